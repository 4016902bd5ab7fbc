-- Complete traversals entering each road link per 5-minute window, and flow per lane-hour.
WITH rows_ AS (
  SELECT DISTINCT ON (name, t) name, t, link FROM trajectories WHERE link IS NOT NULL),
seq AS (
  SELECT *, lag(link) OVER w AS prev_link, lead(link) OVER w AS next_link, lead(t) OVER w AS next_t,
         row_number() OVER w AS rn
  FROM rows_ WINDOW w AS (PARTITION BY name ORDER BY t)),
marked AS (
  SELECT *, link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted') AND (prev_link IS NULL OR prev_link <> link) AS is_start
  FROM seq),
runs AS (
  SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (PARTITION BY name ORDER BY t) AS run_no FROM marked),
spans AS (
  SELECT name, run_no, any_value(link) AS link, min(t) AS entry_t,
         CASE WHEN count(*) = count(next_t) THEN max(next_t) END AS exit_t
  FROM runs WHERE link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted') GROUP BY name, run_no)
SELECT s.link, CAST(floor(s.entry_t / 300) * 300 AS BIGINT) AS window_start, count(*) AS entries,
       avg((s.exit_t - s.entry_t)::DOUBLE) AS mean_seconds,
       count(*) * 12.0 / any_value(r.number_of_lanes) AS flow_per_lane_hour
FROM spans s JOIN road_links r ON r.link = s.link
WHERE s.exit_t IS NOT NULL
GROUP BY s.link, CAST(floor(s.entry_t / 300) * 300 AS BIGINT)
