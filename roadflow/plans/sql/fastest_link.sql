-- The changelog version in range with the largest running mean speed (numbers, then NaN, then null).
SELECT link, vcount, vspeed, time FROM (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS et FROM link_stats_log)
WHERE et BETWEEN TIMESTAMP '2024-05-30 12:00:00' AND TIMESTAMP '2024-06-02 12:00:00'
ORDER BY (CASE WHEN vspeed IS NULL THEN 0 WHEN isnan(vspeed) THEN 1 ELSE 2 END) DESC, vspeed DESC,
         et ASC NULLS LAST, time ASC NULLS LAST, link ASC NULLS LAST, vcount ASC NULLS LAST, vspeed ASC NULLS LAST
LIMIT 1
