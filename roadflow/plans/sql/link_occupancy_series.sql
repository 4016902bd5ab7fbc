-- Distinct vehicles and samples per road link and minute.
SELECT link, CAST(floor(t / 60) AS BIGINT) AS minute, count(DISTINCT name) AS vehicles, count(*) AS samples
FROM trajectories WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted') GROUP BY ALL
