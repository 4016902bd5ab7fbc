-- Versions whose running count fell below the previous version of the link.
SELECT _id, link, time, vcount, previous_vcount FROM (
  SELECT *, lag(vcount) OVER (PARTITION BY link ORDER BY et, vcount, _id) AS previous_vcount
  FROM (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS et FROM link_stats_log) WHERE et IS NOT NULL)
WHERE vcount < previous_vcount
