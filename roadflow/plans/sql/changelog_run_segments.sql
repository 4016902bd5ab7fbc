-- Ingest runs per link of the changelog: distinct versions with a valid time,
-- ordered by time, count, speed and time text; a fall in count opens a new run.
WITH versions AS (
  SELECT DISTINCT link, time, vcount, vspeed, et FROM (
    SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS et
    FROM link_stats_log)
  WHERE et IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN vcount < lag(vcount) OVER (PARTITION BY link ORDER BY et, vcount, vspeed NULLS FIRST, time) THEN 1 ELSE 0 END AS restart
  FROM versions
), runs AS (
  SELECT *, 1 + sum(restart) OVER (PARTITION BY link ORDER BY et, vcount, vspeed NULLS FIRST, time ROWS UNBOUNDED PRECEDING) AS run
  FROM flagged
)
SELECT link, run, min(et) AS first_time, max(et) AS last_time, count(*) AS versions,
       last(vcount ORDER BY et, vcount, vspeed NULLS FIRST, time) AS final_vcount,
       last(vspeed ORDER BY et, vcount, vspeed NULLS FIRST, time) AS final_vspeed
FROM runs GROUP BY link, run
