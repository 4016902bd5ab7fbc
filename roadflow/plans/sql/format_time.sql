-- Broker timestamps as UTC wall time text, whole seconds.
SELECT "partition", "offset", strftime(make_timestamp(epoch_us("timestamp")), '%d/%m/%Y %H:%M:%S') AS time_text
FROM position_messages
