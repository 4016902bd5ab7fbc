-- Running per-link statistics with one version per tick that touched the link.
WITH pub AS (
  SELECT link, v::FLOAT::DOUBLE AS speed, TIMESTAMP '2024-06-01 00:00:00' + to_seconds(t) AS et,
         CAST(ceil(t / 5.0) * 5 AS BIGINT) AS tick
  FROM trajectories WHERE link IS NULL OR link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted')),
per_tick AS (
  SELECT tick, link, count(*) AS n, sum(speed) AS total, count(speed) AS known, max(et) AS latest
  FROM pub WHERE tick < (SELECT max(t) FROM trajectories) GROUP BY tick, link)
SELECT tick, link, CAST(sum(n) OVER w AS BIGINT) AS vcount,
       CASE WHEN sum(known) OVER w > 0 THEN sum(total) OVER w / sum(known) OVER w END AS vspeed,
       strftime(max(latest) OVER w, '%d/%m/%Y %H:%M:%S') AS "time"
FROM per_tick
WINDOW w AS (PARTITION BY link ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
