-- Final per-link statistics of the replayed events.
SELECT link, count(*) AS vcount, avg(v::FLOAT::DOUBLE) AS vspeed,
       strftime(max(TIMESTAMP '2024-06-01 00:00:00' + to_seconds(t)), '%d/%m/%Y %H:%M:%S') AS "time"
FROM (SELECT *, CAST(ceil(t / 5.0) * 5 AS BIGINT) AS tick FROM trajectories
      WHERE link IS NULL OR link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted'))
WHERE tick < (SELECT max(t) FROM trajectories)
GROUP BY link
