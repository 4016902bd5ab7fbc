-- Mean known speed per link of the raw store.
SELECT link, avg(speed::DOUBLE) AS vspeed FROM raw_positions GROUP BY link
