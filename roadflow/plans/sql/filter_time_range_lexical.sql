-- Stored events whose time text sorts inside the text window.
SELECT name, origin, destination, time, link, "position", spacing, speed FROM raw_positions
WHERE time >= '01/06/2024 00:00:00' AND time <= '26/06/2024 00:00:00'
