-- One row per vehicle trip: its summary and the road links it drove in order,
-- consecutive repeats collapsed (an empty list when it never drove a road link).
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
         max(t) AS last_t,
         CASE WHEN bool_or(link = 'trip_end') THEN 'arrived'
              WHEN bool_or(link = 'trip_aborted') THEN 'aborted' ELSE 'unfinished' END AS outcome
  FROM trajectories GROUP BY name
)
SELECT trips.name, orig, dest, departure_t, last_t, outcome,
       len(coalesce(path, []::VARCHAR[])) AS path_links, coalesce(path, []::VARCHAR[]) AS path
FROM trips LEFT JOIN paths ON trips.name = paths.name
