-- pwsweather payload per station and tick, as plain range joins.
-- key: device_id, dateutc
WITH p AS (SELECT coalesce(send_interval_minutes, 15) * 60 AS i FROM destinations WHERE destination = 'pwsweather'),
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
    coalesce(sum(CASE WHEN r.timestamp_unix > k.t - 86400 THEN r.rainfall_mm::DECIMAL(18,6) END)::DOUBLE, 0.0) AS rain_24h,
    coalesce(sum(CASE WHEN r.timestamp_unix > k.t - 2628000 THEN r.rainfall_mm::DECIMAL(18,6) END)::DOUBLE, 0.0) AS rain_month,
    coalesce(sum(CASE WHEN r.timestamp_unix > k.t - 31536000 THEN r.rainfall_mm::DECIMAL(18,6) END)::DOUBLE, 0.0) AS rain_year
  FROM k, p JOIN readings r ON r.device_id = k.device_id
    AND r.timestamp_unix > k.t - greatest(p.i, 31536000) AND r.timestamp_unix <= k.t
  GROUP BY k.device_id, k.t
)
SELECT device_id, strftime(make_timestamp(t * 1000000), '%Y-%m-%d %H:%M:%S') AS dateutc,
  CASE WHEN isfinite(dir_circ) THEN printf('%.2f', dir_circ)::DOUBLE + 0.0 END AS winddir,
  CASE WHEN isfinite(w_mean*2.2369362920544025) THEN printf('%.2f', w_mean*2.2369362920544025)::DOUBLE + 0.0 END AS windspeedmph,
  CASE WHEN isfinite((9.0/5.0*(t_mean) + 32.0)) THEN printf('%.2f', (9.0/5.0*(t_mean) + 32.0))::DOUBLE + 0.0 END AS tempf,
  CASE WHEN isfinite(rain_1h*0.0393700787) THEN printf('%.2f', rain_1h*0.0393700787)::DOUBLE + 0.0 END AS rainin,
  CASE WHEN isfinite(rain_24h*0.0393700787) THEN printf('%.2f', rain_24h*0.0393700787)::DOUBLE + 0.0 END AS dailyrainin,
  CASE WHEN isfinite(rain_month*0.0393700787) THEN printf('%.2f', rain_month*0.0393700787)::DOUBLE + 0.0 END AS monthrainin,
  CASE WHEN isfinite(rain_year*0.0393700787) THEN printf('%.2f', rain_year*0.0393700787)::DOUBLE + 0.0 END AS yearrainin,
  CASE WHEN isfinite((9.0/5.0*((CASE WHEN (h_mean) > 0 AND (t_mean) <> -237.7 AND (17.27*(t_mean)/(237.7 + (t_mean)) + ln((h_mean)/100.0)) <> 17.27 THEN 237.7*(17.27*(t_mean)/(237.7 + (t_mean)) + ln((h_mean)/100.0))/(17.27 - (17.27*(t_mean)/(237.7 + (t_mean)) + ln((h_mean)/100.0))) END)) + 32.0)) THEN printf('%.2f', (9.0/5.0*((CASE WHEN (h_mean) > 0 AND (t_mean) <> -237.7 AND (17.27*(t_mean)/(237.7 + (t_mean)) + ln((h_mean)/100.0)) <> 17.27 THEN 237.7*(17.27*(t_mean)/(237.7 + (t_mean)) + ln((h_mean)/100.0))/(17.27 - (17.27*(t_mean)/(237.7 + (t_mean)) + ln((h_mean)/100.0))) END)) + 32.0))::DOUBLE + 0.0 END AS dewptf,
  CASE WHEN isfinite(h_mean) THEN printf('%.2f', h_mean)::DOUBLE + 0.0 END AS humidity
FROM g WHERE n_i > 0
