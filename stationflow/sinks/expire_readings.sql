-- Readings kept by the daily retention at the newest reading time.
-- key: reading_id
WITH a AS (SELECT max(timestamp_unix) AS t FROM readings)
SELECT reading_id, device_id, make_timestamp(timestamp_unix * 1000000) AS timestamp FROM readings, a
WHERE timestamp_unix >= a.t - a.t % 86400
