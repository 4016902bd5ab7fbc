-- Rows per link of the raw store.
SELECT link, count(*) AS vcount FROM raw_positions GROUP BY link
