-- The changelog version in range with the smallest running count.
SELECT link, vcount, vspeed, time FROM (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS et FROM link_stats_log)
WHERE time >= '01/06/2024 00:00:00' AND time <= '26/06/2024 00:00:00'
ORDER BY (CASE WHEN vcount IS NULL THEN 0 ELSE 2 END) DESC, vcount ASC,
         et ASC NULLS LAST, time ASC NULLS LAST, link ASC NULLS LAST, vcount ASC NULLS LAST, vspeed ASC NULLS LAST
LIMIT 1
