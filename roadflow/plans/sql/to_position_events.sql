-- Trajectory rows as position events.
SELECT name, orig AS origin, dest AS destination,
       strftime(TIMESTAMP '2024-06-01 00:00:00' + to_seconds(t), '%d/%m/%Y %H:%M:%S') AS "time", link,
       x::FLOAT AS "position", s::FLOAT AS spacing, v::FLOAT AS speed,
       TIMESTAMP '2024-06-01 00:00:00' + to_seconds(t) AS event_time
FROM trajectories
