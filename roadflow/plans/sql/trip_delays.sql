-- Arrived trips: time from the first road-link row to arrival against the
-- free-flow time (length / free-flow speed) summed over every link entered.
WITH steps AS (
  SELECT DISTINCT name, t, link FROM trajectories
  WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted')
), entries AS (
  SELECT name, link FROM (SELECT *, lag(link) OVER (PARTITION BY name ORDER BY t) AS prev_link FROM steps)
  WHERE prev_link IS NULL OR prev_link <> link
), per_trip AS (
  SELECT name, count(*) AS entered_links,
         CASE WHEN count(r.link) = count(*) THEN sum(r.length / r.free_flow_speed) END AS free_flow_seconds
  FROM entries e LEFT JOIN road_links r ON r.link = e.link GROUP BY name
), trips AS (
  SELECT name, arg_min(orig, t) AS orig, arg_min(dest, t) AS dest,
         min(t) FILTER (WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted')) AS departure_t,
         max(t) AS arrival_t, bool_or(link = 'trip_end') AS arrived
  FROM trajectories GROUP BY name
)
SELECT trips.name, orig, dest, departure_t, arrival_t, entered_links,
       (arrival_t - departure_t)::DOUBLE AS travel_seconds, free_flow_seconds,
       (arrival_t - departure_t) - free_flow_seconds AS delay_seconds,
       (arrival_t - departure_t) / free_flow_seconds AS travel_time_index
FROM trips JOIN per_trip ON trips.name = per_trip.name
WHERE arrived
