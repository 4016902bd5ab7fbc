-- Runs of consecutive minutes with mean known speed below half of free flow, per road link.
WITH minute_speed AS (
  SELECT link, CAST(floor(t / 60) AS BIGINT) AS minute, avg(v) AS speed FROM trajectories
  WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted')
    AND v IS NOT NULL AND NOT isnan(v)
  GROUP BY ALL),
slow AS (
  SELECT m.link, m.minute, m.speed / r.free_flow_speed AS speed_ratio
  FROM minute_speed m JOIN road_links r ON r.link = m.link
  WHERE m.speed / r.free_flow_speed < 0.5),
islands AS (
  SELECT *, minute - row_number() OVER (PARTITION BY link ORDER BY minute) AS grp FROM slow)
SELECT link, min(minute) AS start_minute, max(minute) AS end_minute, count(*) AS minutes,
       min(speed_ratio) AS min_speed_ratio
FROM islands GROUP BY link, grp
