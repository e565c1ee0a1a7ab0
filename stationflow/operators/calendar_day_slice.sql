-- Readings of the UTC day up to the newest reading time.
-- key: reading_id
WITH a AS (SELECT max(timestamp_unix) AS t FROM readings),
d AS (SELECT t, CASE WHEN t % 86400 = 0 THEN t - 86400 ELSE t - t % 86400 END AS d FROM a)
SELECT reading_id, device_id, make_timestamp(timestamp_unix * 1000000) AS timestamp FROM readings, d
WHERE timestamp_unix > d.d AND timestamp_unix <= d.t
