-- Wall time of each trajectory row from the base time.
SELECT name, t, TIMESTAMP '2024-06-01 00:00:00' + to_seconds(t) AS event_time FROM trajectories
