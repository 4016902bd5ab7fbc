-- Events and distinct vehicles per calendar day and link.
SELECT CAST(et AS DATE) AS event_date, link, count(*) AS events, count(DISTINCT name) AS vehicles
FROM (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS et FROM raw_positions) WHERE et IS NOT NULL GROUP BY ALL
