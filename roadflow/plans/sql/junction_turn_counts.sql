-- Turning movements: vehicles entering a road link from another road link,
-- per junction (start of the new link), simulation hour of entry, from and to
-- link, with the share of the from link's turns in that hour.
WITH steps AS (
  SELECT DISTINCT name, t, link FROM trajectories
  WHERE link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end', 'trip_aborted')
), turns AS (
  SELECT t // 3600 AS hour, prev_link AS from_link, link AS to_link, count(*) AS turns
  FROM (SELECT *, lag(link) OVER (PARTITION BY name ORDER BY t) AS prev_link FROM steps)
  WHERE prev_link IS NOT NULL AND prev_link <> link
  GROUP BY ALL
)
SELECT r.start_node AS junction, hour, from_link, to_link, turns,
       turns / sum(turns) OVER (PARTITION BY hour, from_link) AS turn_share
FROM turns LEFT JOIN road_links r ON r.link = turns.to_link
