-- Per link, the version with the latest valid time, then the largest count.
SELECT link, vcount, vspeed, time FROM (
  SELECT *, row_number() OVER (PARTITION BY link ORDER BY et DESC, vcount DESC, _id DESC) AS rn
  FROM (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS et FROM link_stats_log) WHERE et IS NOT NULL)
WHERE rn = 1
