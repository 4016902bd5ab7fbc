-- Arrived trips per origin, destination and departure hour: travel time from
-- the first road-link row to arrival, and the mean ratio to the free-flow time
-- of the links driven (over trips whose links are all in the network table).
WITH steps AS (
  SELECT DISTINCT name, t, link FROM trajectories
  WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted')
), entries AS (
  SELECT name, link FROM (SELECT *, lag(link) OVER (PARTITION BY name ORDER BY t) AS prev_link FROM steps)
  WHERE prev_link IS NULL OR prev_link <> link
), per_trip AS (
  SELECT name, CASE WHEN count(r.link) = count(*) THEN sum(r.length / r.free_flow_speed) END AS free_flow_seconds
  FROM entries e LEFT JOIN road_links r ON r.link = e.link GROUP BY name
), trips AS (
  SELECT name, arg_min(orig, t) AS orig, arg_min(dest, t) AS dest,
         min(t) FILTER (WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted')) AS departure_t,
         max(t) AS arrival_t, bool_or(link = 'trip_end') AS arrived
  FROM trajectories GROUP BY name
), delays AS (
  SELECT orig, dest, departure_t, (arrival_t - departure_t)::DOUBLE AS travel_seconds, free_flow_seconds
  FROM trips JOIN per_trip ON trips.name = per_trip.name WHERE arrived
)
SELECT orig, dest, departure_t // 3600 AS departure_hour, count(*) AS trips,
       avg(travel_seconds) AS mean_travel_seconds, min(travel_seconds) AS min_travel_seconds,
       max(travel_seconds) AS max_travel_seconds, avg(travel_seconds / free_flow_seconds) AS mean_travel_time_index
FROM delays GROUP BY ALL
