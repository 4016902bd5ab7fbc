-- Least-squares speed-density line per road link from minute observations.
WITH obs AS (
  SELECT t.link, floor(t.t / 60) AS minute, avg(t.v) AS speed,
         count(DISTINCT t.name) / (any_value(r.length) / 1000.0) / any_value(r.number_of_lanes) AS density
  FROM trajectories t JOIN road_links r ON r.link = t.link
  WHERE t.v IS NOT NULL AND NOT isnan(t.v) GROUP BY t.link, floor(t.t / 60))
SELECT link, count(*) AS observations, regr_intercept(speed, density) AS intercept,
       regr_slope(speed, density) AS slope
FROM obs GROUP BY link HAVING count(*) >= 3 AND var_pop(density) > 0
