-- Stored events whose valid time lies in the report window.
SELECT name, origin, destination, time, link, "position", spacing, speed FROM raw_positions
WHERE CASE WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END BETWEEN TIMESTAMP '2024-05-30 12:00:00' AND TIMESTAMP '2024-06-02 12:00:00'
