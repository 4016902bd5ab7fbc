-- Moving rows with their right-closed 5 s tick, ticks below the horizon only.
SELECT name, t, link, tick FROM (
  SELECT name, t, link, CAST(ceil(t / 5.0) * 5 AS BIGINT) AS tick FROM trajectories
  WHERE link IS NULL OR link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted'))
WHERE tick < (SELECT max(t) FROM trajectories)
