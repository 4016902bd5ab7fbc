-- Rows of the tick ending at 28800 with a 5 s interval.
SELECT name, orig, dest, t, link, x, s, v FROM trajectories WHERE t > 28800 - 5 AND t <= 28800
