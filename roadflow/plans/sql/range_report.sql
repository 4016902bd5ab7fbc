-- The three reader questions for one window.
WITH log AS (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS et FROM link_stats_log),
raw AS (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS et FROM raw_positions),
least AS (
  SELECT 'least_busy_link' AS question, vcount::DOUBLE AS value, link, NULL::VARCHAR AS name, time
  FROM log WHERE et BETWEEN TIMESTAMP '2024-05-30 12:00:00' AND TIMESTAMP '2024-06-02 12:00:00'
  ORDER BY vcount ASC, et ASC NULLS LAST, time ASC NULLS LAST, link ASC NULLS LAST, vspeed ASC NULLS LAST
  LIMIT 1),
fastest AS (
  SELECT 'fastest_link' AS question, vspeed AS value, link, NULL::VARCHAR AS name, time
  FROM log WHERE et BETWEEN TIMESTAMP '2024-05-30 12:00:00' AND TIMESTAMP '2024-06-02 12:00:00'
  ORDER BY (CASE WHEN vspeed IS NULL THEN 0 WHEN isnan(vspeed) THEN 1 ELSE 2 END) DESC, vspeed DESC,
           et ASC NULLS LAST, time ASC NULLS LAST, link ASC NULLS LAST, vcount ASC NULLS LAST, vspeed ASC NULLS LAST
  LIMIT 1),
furthest AS (
  SELECT 'longest_trip' AS question, "position"::DOUBLE AS value, link, name, time
  FROM raw WHERE et BETWEEN TIMESTAMP '2024-05-30 12:00:00' AND TIMESTAMP '2024-06-02 12:00:00'
  ORDER BY (CASE WHEN "position" IS NULL THEN 0 WHEN isnan("position") THEN 1 ELSE 2 END) DESC, "position" DESC,
           et ASC NULLS LAST, time ASC NULLS LAST, name ASC NULLS LAST, origin ASC NULLS LAST,
           destination ASC NULLS LAST, link ASC NULLS LAST, "position" ASC NULLS LAST,
           spacing ASC NULLS LAST, speed ASC NULLS LAST
  LIMIT 1)
SELECT * FROM least UNION ALL SELECT * FROM fastest UNION ALL SELECT * FROM furthest
