-- The stored event in range with the largest position (numbers, then NaN, then null).
SELECT name, origin, destination, time, link, "position", spacing, speed
FROM (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS et FROM raw_positions)
WHERE et BETWEEN TIMESTAMP '2024-05-30 12:00:00' AND TIMESTAMP '2024-06-02 12:00:00'
ORDER BY (CASE WHEN "position" IS NULL THEN 0 WHEN isnan("position") THEN 1 ELSE 2 END) DESC, "position" DESC,
         et ASC NULLS LAST, time ASC NULLS LAST, name ASC NULLS LAST, origin ASC NULLS LAST,
         destination ASC NULLS LAST, link ASC NULLS LAST, "position" ASC NULLS LAST,
         spacing ASC NULLS LAST, speed ASC NULLS LAST
LIMIT 1
