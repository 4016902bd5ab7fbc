-- One row per distinct event of the raw store with its number of copies.
SELECT name, origin, destination, time, link, "position", spacing, speed, count(*) AS copies
FROM raw_positions GROUP BY ALL
