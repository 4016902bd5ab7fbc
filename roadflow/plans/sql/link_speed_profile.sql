-- Events and mean known speed per link and hour of day.
SELECT link, CAST(hour(et) AS INTEGER) AS hour, count(*) AS events, avg(speed::DOUBLE) AS mean_speed
FROM (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS et FROM raw_positions) WHERE et IS NOT NULL GROUP BY ALL
