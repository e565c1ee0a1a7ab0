-- Rain since UTC midnight for every station and tick; the midnight tick closes the previous day.
-- key: device_id, tick
WITH k AS (SELECT DISTINCT device_id, timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900 AS t FROM readings),
d AS (SELECT device_id, t, CASE WHEN t % 86400 = 0 THEN t - 86400 ELSE t - t % 86400 END AS d FROM k)
SELECT d.device_id, make_timestamp(d.t * 1000000) AS tick,
  coalesce(sum(r.rainfall_mm::DECIMAL(18,6))::DOUBLE, 0.0) AS rain_today
FROM d LEFT JOIN readings r ON r.device_id = d.device_id AND r.timestamp_unix > d.d AND r.timestamp_unix <= d.t
GROUP BY d.device_id, d.t
