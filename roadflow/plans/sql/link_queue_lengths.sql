-- Per road link and simulation minute with a stopped sample (known speed at
-- most 0): distinct stopped vehicles and the distance from the link's end to
-- the furthest-back stopped sample, also as a share of the link length.
SELECT q.link, minute, queued_vehicles, r.length - back_x AS back_of_queue_metres,
       (r.length - back_x) / r.length AS queue_share
FROM (
  SELECT link, t // 60 AS minute, count(DISTINCT name) AS queued_vehicles, min(x) AS back_x
  FROM trajectories
  WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted')
    AND v <= 0 AND NOT isnan(v)
  GROUP BY ALL
) q JOIN road_links r ON r.link = q.link
