-- Trajectory rows that are not stopped markers; null links stay.
SELECT name, orig, dest, t, link, x, s, v FROM trajectories
WHERE link IS NULL OR link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted')
