-- windy payload per station and tick with the historic arithmetic, as plain range joins.
-- key: device_id, dateutc
WITH p AS (SELECT coalesce(send_interval_minutes, 15) * 60 AS i FROM destinations WHERE destination = 'windy'),
k AS (
  SELECT DISTINCT device_id, timestamp_unix + ((-timestamp_unix) % p.i + p.i) % p.i AS t FROM readings, p
  UNION
  SELECT DISTINCT device_id, timestamp_unix + p.i FROM readings, p WHERE timestamp_unix % p.i = 0
),
g AS (
  SELECT k.device_id, k.t,
    sum(CASE WHEN r.timestamp_unix >= k.t - p.i THEN r.temperature_c::DECIMAL(18,6) END)::DOUBLE / count(CASE WHEN r.timestamp_unix >= k.t - p.i THEN r.temperature_c END) AS t_mean,
    sum(CASE WHEN r.timestamp_unix >= k.t - p.i THEN r.humidity::DECIMAL(18,6) END)::DOUBLE / count(CASE WHEN r.timestamp_unix >= k.t - p.i THEN r.humidity END) AS h_mean,
    sum(CASE WHEN r.timestamp_unix >= k.t - p.i THEN r.wind_speed_avg_ms::DECIMAL(18,6) END)::DOUBLE / count(CASE WHEN r.timestamp_unix >= k.t - p.i THEN r.wind_speed_avg_ms END) AS w_mean,
    CASE WHEN count(CASE WHEN r.timestamp_unix >= k.t - p.i THEN r.wind_direction_degrees END) > 0 AND sqrt(sum(sin(radians(CASE WHEN r.timestamp_unix >= k.t - p.i THEN r.wind_direction_degrees END)))^2 + sum(cos(radians(CASE WHEN r.timestamp_unix >= k.t - p.i THEN r.wind_direction_degrees END)))^2) / count(CASE WHEN r.timestamp_unix >= k.t - p.i THEN r.wind_direction_degrees END) >= 1e-9 THEN (degrees(atan2(sum(sin(radians(CASE WHEN r.timestamp_unix >= k.t - p.i THEN r.wind_direction_degrees END))), sum(cos(radians(CASE WHEN r.timestamp_unix >= k.t - p.i THEN r.wind_direction_degrees END))))) + 360.0) % 360.0 END AS dir_circ,
    sum(CASE WHEN r.timestamp_unix >= k.t - p.i THEN r.wind_direction_degrees::DECIMAL(18,6) END)::DOUBLE / count(CASE WHEN r.timestamp_unix >= k.t - p.i THEN r.wind_direction_degrees END) AS dir_arith,
    sum(CASE WHEN r.timestamp_unix >= k.t - p.i THEN r.rainfall_mm::DECIMAL(18,6) END)::DOUBLE AS rain_i,
    count(CASE WHEN r.timestamp_unix >= k.t - p.i THEN 1 END) AS n_i,
    coalesce(sum(CASE WHEN r.timestamp_unix >= k.t - 3600 THEN r.rainfall_mm::DECIMAL(18,6) END)::DOUBLE, 0.0) AS rain_1h
  FROM k, p JOIN readings r ON r.device_id = k.device_id
    AND r.timestamp_unix >= k.t - greatest(p.i, 3600) AND r.timestamp_unix <= k.t
  GROUP BY k.device_id, k.t
)
SELECT device_id, strftime(make_timestamp(t * 1000000), '%Y-%m-%d %H:%M:%S') AS dateutc,
  CASE WHEN isfinite(t_mean) THEN printf('%.2f', t_mean)::DOUBLE + 0.0 END AS temp,
  CASE WHEN isfinite(w_mean) THEN printf('%.2f', w_mean)::DOUBLE + 0.0 END AS wind,
  CASE WHEN isfinite(dir_arith) THEN printf('%.2f', dir_arith)::DOUBLE + 0.0 END AS winddir,
  CASE WHEN isfinite(h_mean) THEN printf('%.2f', h_mean)::DOUBLE + 0.0 END AS rh,
  (CASE WHEN (h_mean) > 0 AND (t_mean) <> -(237.0/7.0) AND (17.27*(t_mean)/((237.0/7.0) + (t_mean)) + ln((h_mean)/100.0)) <> 17.27 THEN (237.0/7.0)*(17.27*(t_mean)/((237.0/7.0) + (t_mean)) + ln((h_mean)/100.0))/(17.27 - (17.27*(t_mean)/((237.0/7.0) + (t_mean)) + ln((h_mean)/100.0))) END) AS dewpoint,
  CASE WHEN isfinite(rain_1h) THEN printf('%.2f', rain_1h)::DOUBLE + 0.0 END AS precip
FROM g WHERE n_i > 0
