-- Interval, hour, day and two-minute aggregates per station and tick.
-- key: device_id, tick
WITH k AS (SELECT DISTINCT device_id, timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900 AS t FROM readings),
g AS (
  SELECT k.device_id, k.t,
    sum(CASE WHEN r.timestamp_unix > k.t - 900 THEN r.temperature_c::DECIMAL(18,6) END)::DOUBLE
      / count(CASE WHEN r.timestamp_unix > k.t - 900 THEN r.temperature_c END) AS i_temperature_c,
    sum(CASE WHEN r.timestamp_unix > k.t - 900 THEN r.rainfall_mm::DECIMAL(18,6) END)::DOUBLE AS i_rainfall_mm,
    coalesce(sum(CASE WHEN r.timestamp_unix > k.t - 3600 THEN r.rainfall_mm::DECIMAL(18,6) END)::DOUBLE, 0.0) AS h1_rainfall_mm,
    coalesce(sum(r.rainfall_mm::DECIMAL(18,6))::DOUBLE, 0.0) AS d1_rainfall_mm,
    sum(CASE WHEN r.timestamp_unix > k.t - 120 THEN r.wind_speed_avg_ms::DECIMAL(18,6) END)::DOUBLE
      / count(CASE WHEN r.timestamp_unix > k.t - 120 THEN r.wind_speed_avg_ms END) AS m2_wind_speed_avg_ms
  FROM k JOIN readings r ON r.device_id = k.device_id AND r.timestamp_unix > k.t - 86400 AND r.timestamp_unix <= k.t
  GROUP BY k.device_id, k.t
)
SELECT device_id, make_timestamp(t * 1000000) AS tick, i_temperature_c, i_rainfall_mm, h1_rainfall_mm, d1_rainfall_mm,
  m2_wind_speed_avg_ms FROM g
