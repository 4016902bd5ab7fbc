-- One summary per vehicle trip.
SELECT name, arg_min(orig, t) AS orig, arg_min(dest, t) AS dest,
       min(t) FILTER (WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted')) AS departure_t,
       max(t) AS last_t,
       count(DISTINCT link) FILTER (WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted')) AS links,
       CASE WHEN bool_or(link = 'trip_end') THEN 'arrived'
            WHEN bool_or(link = 'trip_aborted') THEN 'aborted' ELSE 'unfinished' END AS outcome
FROM trajectories GROUP BY name
