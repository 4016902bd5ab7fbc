-- Latest valid event time per link, compared as moments.
SELECT link, strftime(max(CASE WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END), '%d/%m/%Y %H:%M:%S') AS "time" FROM raw_positions GROUP BY link
