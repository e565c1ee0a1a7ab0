-- Trailing rain totals at the newest reading time.
-- key: device_id
WITH a AS (SELECT max(timestamp_unix) AS t FROM readings)
SELECT device_id,
  coalesce(sum(CASE WHEN timestamp_unix > a.t - 3600 THEN rainfall_mm::DECIMAL(18,6) END)::DOUBLE, 0.0) AS rain_1h,
  coalesce(sum(CASE WHEN timestamp_unix > a.t - 21600 THEN rainfall_mm::DECIMAL(18,6) END)::DOUBLE, 0.0) AS rain_6h,
  coalesce(sum(CASE WHEN timestamp_unix > a.t - 86400 THEN rainfall_mm::DECIMAL(18,6) END)::DOUBLE, 0.0) AS rain_24h,
  coalesce(sum(CASE WHEN timestamp_unix > a.t - 2628000 THEN rainfall_mm::DECIMAL(18,6) END)::DOUBLE, 0.0) AS rain_month,
  coalesce(sum(CASE WHEN timestamp_unix > a.t - 31536000 THEN rainfall_mm::DECIMAL(18,6) END)::DOUBLE, 0.0) AS rain_year
FROM readings, a WHERE timestamp_unix > a.t - 31536000 AND timestamp_unix <= a.t
GROUP BY device_id
