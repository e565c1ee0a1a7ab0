-- Readings in the 6 hours up to the newest reading time.
-- key: reading_id
SELECT reading_id, device_id, make_timestamp(timestamp_unix * 1000000) AS timestamp FROM readings
WHERE timestamp_unix > (SELECT max(timestamp_unix) FROM readings) - 21600 AND timestamp_unix <= (SELECT max(timestamp_unix) FROM readings)
