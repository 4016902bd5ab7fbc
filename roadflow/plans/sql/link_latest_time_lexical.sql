-- Greatest time text per link, compared as text.
SELECT link, max(time) AS "time" FROM raw_positions GROUP BY link
