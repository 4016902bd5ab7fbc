-- Per vehicle, over road-link samples with a known speed in time order: stops
-- (a sample at speed <= 0 after a moving sample, or first) and the seconds
-- from each stopped sample to the vehicle's next sample.
WITH samples AS (
  SELECT DISTINCT name, t, v FROM trajectories
  WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted')
    AND v IS NOT NULL AND NOT isnan(v)
), ordered AS (
  SELECT name, t, v, lag(v) OVER w AS prev_v, lead(t) OVER w AS next_t
  FROM samples WINDOW w AS (PARTITION BY name ORDER BY t)
)
SELECT name,
       count(*) FILTER (WHERE v <= 0 AND (prev_v IS NULL OR prev_v > 0)) AS stops,
       coalesce(sum(CASE WHEN v <= 0 THEN next_t - t END), 0)::BIGINT AS stopped_seconds
FROM ordered GROUP BY name
