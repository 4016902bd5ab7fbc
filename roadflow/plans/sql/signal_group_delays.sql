-- Per junction (a link's end node), signal group and simulation hour: road-link
-- samples with a known speed, their mean speed and the share at speed <= 0.
SELECT r.end_node AS junction, r.signal_group, t // 3600 AS hour, count(*) AS samples,
       avg(v) AS mean_speed, count(*) FILTER (WHERE v <= 0) / count(*) AS stopped_share
FROM trajectories s JOIN road_links r ON r.link = s.link
WHERE s.link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted')
  AND v IS NOT NULL AND NOT isnan(v)
GROUP BY ALL
