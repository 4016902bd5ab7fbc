-- Mean observed speed per road link relative to free flow.
WITH obs AS (
  SELECT link, count(*) AS samples, avg(v) AS mean_speed FROM trajectories
  WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY link)
SELECT r.link, coalesce(o.samples, 0) AS samples, o.mean_speed, r.free_flow_speed,
       o.mean_speed / r.free_flow_speed AS speed_index
FROM road_links r LEFT JOIN obs o ON o.link = r.link
