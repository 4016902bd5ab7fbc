-- Recorded trajectories, the eight declared columns as stored.
SELECT name, orig, dest, t, link, x, s, v FROM trajectories
