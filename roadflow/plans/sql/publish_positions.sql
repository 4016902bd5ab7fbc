-- The replayed topic decoded: published events with their tick.
SELECT tick, name, orig AS origin, dest AS destination,
       strftime(TIMESTAMP '2024-06-01 00:00:00' + to_seconds(t), '%d/%m/%Y %H:%M:%S') AS "time", link,
       x::FLOAT AS "position", s::FLOAT AS spacing, v::FLOAT AS speed
FROM (SELECT *, CAST(ceil(t / 5.0) * 5 AS BIGINT) AS tick FROM trajectories
      WHERE link IS NULL OR link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted'))
WHERE tick < (SELECT max(t) FROM trajectories)
