-- Routes driven by trips that arrived, per origin-destination pair: trips,
-- share of the pair's arrived trips and mean time from first road link to arrival.
WITH steps AS (
  SELECT DISTINCT name, t, link FROM trajectories
  WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted')
), entries AS (
  SELECT name, t, link FROM (SELECT *, lag(link) OVER (PARTITION BY name ORDER BY t) AS prev_link FROM steps)
  WHERE prev_link IS NULL OR prev_link <> link
), paths AS (
  SELECT name, list(link ORDER BY t) AS path FROM entries GROUP BY name
), trips AS (
  SELECT name, arg_min(orig, t) AS orig, arg_min(dest, t) AS dest,
         min(t) FILTER (WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted')) AS departure_t,
         max(t) AS last_t, bool_or(link = 'trip_end') AS arrived
  FROM trajectories GROUP BY name
), routes AS (
  SELECT orig, dest, coalesce(path, []::VARCHAR[]) AS path, count(*) AS trips,
         avg(last_t - departure_t) AS mean_trip_seconds
  FROM trips LEFT JOIN paths ON trips.name = paths.name
  WHERE arrived GROUP BY ALL
)
SELECT orig, dest, path, trips, trips / sum(trips) OVER (PARTITION BY orig, dest) AS share, mean_trip_seconds
FROM routes
