-- Largest t over every trajectory row.
SELECT max(t) AS horizon FROM trajectories
