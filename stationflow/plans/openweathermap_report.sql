-- openweathermap payload per station and tick, as plain range joins.
-- key: device_id, dt
WITH p AS (SELECT coalesce(send_interval_minutes, 15) * 60 AS i FROM destinations WHERE destination = 'openweathermap'),
k AS (SELECT DISTINCT device_id, timestamp_unix + ((-timestamp_unix) % p.i + p.i) % p.i AS t FROM readings, p),
g AS (
  SELECT k.device_id, k.t,
    sum(CASE WHEN r.timestamp_unix > k.t - p.i THEN r.temperature_c::DECIMAL(18,6) END)::DOUBLE / count(CASE WHEN r.timestamp_unix > k.t - p.i THEN r.temperature_c END) AS t_mean,
    sum(CASE WHEN r.timestamp_unix > k.t - p.i THEN r.humidity::DECIMAL(18,6) END)::DOUBLE / count(CASE WHEN r.timestamp_unix > k.t - p.i THEN r.humidity END) AS h_mean,
    sum(CASE WHEN r.timestamp_unix > k.t - p.i THEN r.wind_speed_avg_ms::DECIMAL(18,6) END)::DOUBLE / count(CASE WHEN r.timestamp_unix > k.t - p.i THEN r.wind_speed_avg_ms END) AS w_mean,
    CASE WHEN count(CASE WHEN r.timestamp_unix > k.t - p.i THEN r.wind_direction_degrees END) > 0 AND sqrt(sum(sin(radians(CASE WHEN r.timestamp_unix > k.t - p.i THEN r.wind_direction_degrees END)))^2 + sum(cos(radians(CASE WHEN r.timestamp_unix > k.t - p.i THEN r.wind_direction_degrees END)))^2) / count(CASE WHEN r.timestamp_unix > k.t - p.i THEN r.wind_direction_degrees END) >= 1e-9 THEN (degrees(atan2(sum(sin(radians(CASE WHEN r.timestamp_unix > k.t - p.i THEN r.wind_direction_degrees END))), sum(cos(radians(CASE WHEN r.timestamp_unix > k.t - p.i THEN r.wind_direction_degrees END))))) + 360.0) % 360.0 END AS dir_circ,
    sum(CASE WHEN r.timestamp_unix > k.t - p.i THEN r.wind_direction_degrees::DECIMAL(18,6) END)::DOUBLE / count(CASE WHEN r.timestamp_unix > k.t - p.i THEN r.wind_direction_degrees END) AS dir_arith,
    sum(CASE WHEN r.timestamp_unix > k.t - p.i THEN r.rainfall_mm::DECIMAL(18,6) END)::DOUBLE AS rain_i,
    count(CASE WHEN r.timestamp_unix > k.t - p.i THEN 1 END) AS n_i,
    coalesce(sum(CASE WHEN r.timestamp_unix > k.t - 3600 THEN r.rainfall_mm::DECIMAL(18,6) END)::DOUBLE, 0.0) AS rain_1h,
    coalesce(sum(CASE WHEN r.timestamp_unix > k.t - 21600 THEN r.rainfall_mm::DECIMAL(18,6) END)::DOUBLE, 0.0) AS rain_6h,
    coalesce(sum(CASE WHEN r.timestamp_unix > k.t - 86400 THEN r.rainfall_mm::DECIMAL(18,6) END)::DOUBLE, 0.0) AS rain_24h
  FROM k, p JOIN readings r ON r.device_id = k.device_id
    AND r.timestamp_unix > k.t - greatest(p.i, 86400) AND r.timestamp_unix <= k.t
  GROUP BY k.device_id, k.t
)
SELECT device_id, t AS dt,
  CASE WHEN isfinite(t_mean) THEN printf('%.2f', t_mean)::DOUBLE + 0.0 END AS temperature,
  CASE WHEN isfinite(w_mean) THEN printf('%.2f', w_mean)::DOUBLE + 0.0 END AS wind_speed,
  CASE WHEN isfinite(dir_circ) THEN printf('%.2f', dir_circ)::DOUBLE + 0.0 END AS wind_deg,
  CASE WHEN isfinite(h_mean) THEN printf('%.2f', h_mean)::DOUBLE + 0.0 END AS humidity,
  CASE WHEN isfinite(rain_1h) THEN printf('%.2f', rain_1h)::DOUBLE + 0.0 END AS rain_1h,
  CASE WHEN isfinite(rain_6h) THEN printf('%.2f', rain_6h)::DOUBLE + 0.0 END AS rain_6h,
  CASE WHEN isfinite(rain_24h) THEN printf('%.2f', rain_24h)::DOUBLE + 0.0 END AS rain_24h
FROM g WHERE n_i > 0
