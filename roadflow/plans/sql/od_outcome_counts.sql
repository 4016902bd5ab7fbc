-- Trips per origin-destination pair split by outcome.
WITH trips AS (
  SELECT name, arg_min(orig, t) AS orig, arg_min(dest, t) AS dest,
         CASE WHEN bool_or(link = 'trip_end') THEN 'arrived'
              WHEN bool_or(link = 'trip_aborted') THEN 'aborted' ELSE 'unfinished' END AS outcome
  FROM trajectories GROUP BY name)
SELECT orig, dest, count(*) AS trips,
       count(*) FILTER (WHERE outcome = 'arrived') AS arrived,
       count(*) FILTER (WHERE outcome = 'aborted') AS aborted,
       count(*) FILTER (WHERE outcome = 'unfinished') AS unfinished
FROM trips GROUP BY orig, dest
