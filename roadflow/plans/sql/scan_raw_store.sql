-- Raw store rows with the parsed event time; ids hidden.
SELECT name, origin, destination, time, link, "position", spacing, speed, CASE WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS event_time
FROM raw_positions
