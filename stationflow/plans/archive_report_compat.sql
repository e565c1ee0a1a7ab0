-- Archive rows per station and 15-minute tick with the historic arithmetic, over the readings table.
-- key: device_id, timestamp
WITH ticked AS (
  SELECT r.*, r.timestamp_unix + ((-r.timestamp_unix) % 900 + 900) % 900 + c.shift AS tick_s
  FROM readings r, (VALUES (0), (900)) AS c(shift)
  WHERE c.shift = 0 OR r.timestamp_unix % 900 = 0
),
g AS (
  SELECT device_id, tick_s,
    sum(temperature_c::DECIMAL(18,6))::DOUBLE / count(temperature_c) AS t,
    sum(humidity::DECIMAL(18,6))::DOUBLE / count(humidity) AS h,
    sum(wind_speed_avg_ms::DECIMAL(18,6))::DOUBLE / count(wind_speed_avg_ms) AS wind,
    sum(device_noise::DECIMAL(18,6))::DOUBLE / count(device_noise) AS noise,
    sum(device_rssi::DECIMAL(18,6))::DOUBLE / count(device_rssi) AS rssi,
    sum(device_snr::DECIMAL(18,6))::DOUBLE / count(device_snr) AS snr,
    sum(device_frequency_1::DECIMAL(18,6))::DOUBLE / count(device_frequency_1) AS f1,
    sum(device_frequency_2::DECIMAL(18,6))::DOUBLE / count(device_frequency_2) AS f2,
    sum(wind_direction_degrees::DECIMAL(18,6))::DOUBLE / count(wind_direction_degrees) AS dir_arith,
    CASE WHEN count(wind_direction_degrees) > 0
          AND sqrt(sum(sin(radians(wind_direction_degrees)))^2 + sum(cos(radians(wind_direction_degrees)))^2) / count(wind_direction_degrees) >= 1e-9
         THEN (degrees(atan2(sum(sin(radians(wind_direction_degrees))), sum(cos(radians(wind_direction_degrees))))) + 360.0) % 360.0
    END AS dir_circ,
    sum(rainfall_mm::DECIMAL(18,6))::DOUBLE AS rain,
    max(rainfall_mm_accumulated_since_boot) AS counter,
    max(wind_speed_max_ms) AS gust,
    bool_or(device_battery_status) AS battery
  FROM ticked GROUP BY device_id, tick_s
),
mc AS (
  SELECT device_id, tick_s, device_modulation, count(*) AS c FROM ticked
  WHERE device_modulation IS NOT NULL GROUP BY ALL
),
m AS (
  SELECT device_id, tick_s, device_modulation FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, tick_s ORDER BY c DESC, device_modulation) AS k FROM mc
  ) WHERE k = 1
)
SELECT
  g.device_id,
  make_timestamp(g.tick_s * 1000000) AS timestamp,
  CASE WHEN isfinite(t) THEN printf('%.2f', t)::DOUBLE + 0.0 END AS temperature_c,
  CASE WHEN isfinite((9.0/5.0*(t) + 32.0)) THEN printf('%.2f', (9.0/5.0*(t) + 32.0))::DOUBLE + 0.0 END AS temperature_f,
  CASE WHEN isfinite(((t) + 273.15)) THEN printf('%.2f', ((t) + 273.15))::DOUBLE + 0.0 END AS temperature_k,
  h AS humidity,
  CASE WHEN isfinite(rain) THEN printf('%.2f', rain)::DOUBLE + 0.0 END AS rainfall_mm,
  CASE WHEN isfinite(rain*0.0393700787) THEN printf('%.2f', rain*0.0393700787)::DOUBLE + 0.0 END AS rainfall_inch,
  CASE WHEN isfinite(counter) THEN printf('%.2f', counter)::DOUBLE + 0.0 END AS rainfall_mm_accumulated_since_boot,
  CASE WHEN isfinite(counter*0.0393700787) THEN printf('%.2f', counter*0.0393700787)::DOUBLE + 0.0 END AS rainfall_inch_accumulated_since_boot,
  CASE WHEN isfinite((CASE WHEN (h) > 0 AND (t) <> -(237.0/7.0) AND (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0)) <> 17.27 THEN (237.0/7.0)*(17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))) END)) THEN printf('%.2f', (CASE WHEN (h) > 0 AND (t) <> -(237.0/7.0) AND (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0)) <> 17.27 THEN (237.0/7.0)*(17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))) END))::DOUBLE + 0.0 END AS dew_point_c,
  CASE WHEN isfinite((9.0/5.0*((CASE WHEN (h) > 0 AND (t) <> -(237.0/7.0) AND (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0)) <> 17.27 THEN (237.0/7.0)*(17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))) END)) + 32.0)) THEN printf('%.2f', (9.0/5.0*((CASE WHEN (h) > 0 AND (t) <> -(237.0/7.0) AND (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0)) <> 17.27 THEN (237.0/7.0)*(17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))) END)) + 32.0))::DOUBLE + 0.0 END AS dew_point_f,
  CASE WHEN isfinite((((CASE WHEN (h) > 0 AND (t) <> -(237.0/7.0) AND (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0)) <> 17.27 THEN (237.0/7.0)*(17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))) END)) + 273.15)) THEN printf('%.2f', (((CASE WHEN (h) > 0 AND (t) <> -(237.0/7.0) AND (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0)) <> 17.27 THEN (237.0/7.0)*(17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))) END)) + 273.15))::DOUBLE + 0.0 END AS dew_point_k,
  CASE WHEN isfinite((((CASE WHEN isfinite(t) THEN printf('%.0f', t)::DOUBLE + 0.0 END) - (CASE WHEN (h) > 0 AND (t) <> -(237.0/7.0) AND (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0)) <> 17.27 THEN (237.0/7.0)*(17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))) END))*126.0 + 4.0)) THEN printf('%.2f', (((CASE WHEN isfinite(t) THEN printf('%.0f', t)::DOUBLE + 0.0 END) - (CASE WHEN (h) > 0 AND (t) <> -(237.0/7.0) AND (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0)) <> 17.27 THEN (237.0/7.0)*(17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))) END))*126.0 + 4.0))::DOUBLE + 0.0 END AS cloud_base_m,
  CASE WHEN isfinite((((CASE WHEN isfinite(t) THEN printf('%.0f', t)::DOUBLE + 0.0 END) - (CASE WHEN (h) > 0 AND (t) <> -(237.0/7.0) AND (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0)) <> 17.27 THEN (237.0/7.0)*(17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))) END))*126.0 + 4.0)*3.281) THEN printf('%.0f', (((CASE WHEN isfinite(t) THEN printf('%.0f', t)::DOUBLE + 0.0 END) - (CASE WHEN (h) > 0 AND (t) <> -(237.0/7.0) AND (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0)) <> 17.27 THEN (237.0/7.0)*(17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/((237.0/7.0) + (t)) + ln((h)/100.0))) END))*126.0 + 4.0)*3.281)::DOUBLE + 0.0 END AS cloud_base_f,
  CASE WHEN isfinite(gust) THEN printf('%.2f', gust)::DOUBLE + 0.0 END AS wind_speed_max_ms,
  CASE WHEN isfinite(gust*2.2369362920544025) THEN printf('%.2f', gust*2.2369362920544025)::DOUBLE + 0.0 END AS wind_speed_max_mph,
  CASE WHEN isfinite(gust*3.6) THEN printf('%.2f', gust*3.6)::DOUBLE + 0.0 END AS wind_speed_max_kmh,
  CASE WHEN isfinite(gust*1.943844) THEN printf('%.2f', gust*1.943844)::DOUBLE + 0.0 END AS wind_speed_max_knots,
  CASE WHEN gust IS NULL THEN NULL ELSE (CASE WHEN gust >= 0.5 THEN 1 ELSE 0 END + CASE WHEN gust >= 1.5 THEN 1 ELSE 0 END + CASE WHEN gust >= 3.3 THEN 1 ELSE 0 END + CASE WHEN gust >= 5.5 THEN 1 ELSE 0 END + CASE WHEN gust >= 7.9 THEN 1 ELSE 0 END + CASE WHEN gust >= 10.7 THEN 1 ELSE 0 END + CASE WHEN gust >= 13.8 THEN 1 ELSE 0 END + CASE WHEN gust >= 17.1 THEN 1 ELSE 0 END + CASE WHEN gust >= 20.7 THEN 1 ELSE 0 END + CASE WHEN gust >= 24.4 THEN 1 ELSE 0 END + CASE WHEN gust >= 28.4 THEN 1 ELSE 0 END + CASE WHEN gust >= 32.6 THEN 1 ELSE 0 END)::INTEGER END AS wind_speed_max_bft,
  CASE WHEN isfinite(wind) THEN printf('%.2f', wind)::DOUBLE + 0.0 END AS wind_speed_avg_ms,
  CASE WHEN isfinite(wind*2.2369362920544025) THEN printf('%.2f', wind*2.2369362920544025)::DOUBLE + 0.0 END AS wind_speed_avg_mph,
  CASE WHEN isfinite(wind*3.6) THEN printf('%.2f', wind*3.6)::DOUBLE + 0.0 END AS wind_speed_avg_kmh,
  CASE WHEN isfinite(wind*1.943844) THEN printf('%.2f', wind*1.943844)::DOUBLE + 0.0 END AS wind_speed_avg_knots,
  CASE WHEN wind IS NULL THEN NULL ELSE (CASE WHEN wind >= 0.5 THEN 1 ELSE 0 END + CASE WHEN wind >= 1.5 THEN 1 ELSE 0 END + CASE WHEN wind >= 3.3 THEN 1 ELSE 0 END + CASE WHEN wind >= 5.5 THEN 1 ELSE 0 END + CASE WHEN wind >= 7.9 THEN 1 ELSE 0 END + CASE WHEN wind >= 10.7 THEN 1 ELSE 0 END + CASE WHEN wind >= 13.8 THEN 1 ELSE 0 END + CASE WHEN wind >= 17.1 THEN 1 ELSE 0 END + CASE WHEN wind >= 20.7 THEN 1 ELSE 0 END + CASE WHEN wind >= 24.4 THEN 1 ELSE 0 END + CASE WHEN wind >= 28.4 THEN 1 ELSE 0 END + CASE WHEN wind >= 32.6 THEN 1 ELSE 0 END)::INTEGER END AS wind_speed_avg_bft,
  CASE WHEN isfinite((CASE WHEN (wind) >= 0 THEN 13.12 + 0.6215*(t) - 11.37*pow(((wind)/3.6), 0.16) + 0.3965*(t)*pow(((wind)/3.6), 0.16) END)) THEN printf('%.2f', (CASE WHEN (wind) >= 0 THEN 13.12 + 0.6215*(t) - 11.37*pow(((wind)/3.6), 0.16) + 0.3965*(t)*pow(((wind)/3.6), 0.16) END))::DOUBLE + 0.0 END AS wind_chill,
  (((CASE WHEN (0.5*((9.0/5.0*(t) + 32.0) + 61.0 + ((9.0/5.0*(t) + 32.0) - 68.0)*1.2 + (h)*0.094)) >= 80.0 THEN (-42.379 + 2.04901523*(9.0/5.0*(t) + 32.0) + 10.14333127*(h) - 0.22475541*(9.0/5.0*(t) + 32.0)*(h) - 6.83783e-3*(9.0/5.0*(t) + 32.0)*(9.0/5.0*(t) + 32.0) - 5.481717e-2*(h)*(h) + 1.22874e-3*(9.0/5.0*(t) + 32.0)*(9.0/5.0*(t) + 32.0)*(h) + 8.5282e-4*(9.0/5.0*(t) + 32.0)*(h)*(h) - 1.99e-6*(9.0/5.0*(t) + 32.0)*(9.0/5.0*(t) + 32.0)*(h)*(h)) ELSE (0.5*((9.0/5.0*(t) + 32.0) + 61.0 + ((9.0/5.0*(t) + 32.0) - 68.0)*1.2 + (h)*0.094)) END) - 32.0)*5.0/9.0) AS heat_index,
  CASE WHEN CASE WHEN isfinite(dir_arith) THEN printf('%.2f', dir_arith)::DOUBLE + 0.0 END >= 360.0 THEN CASE WHEN isfinite(dir_arith) THEN printf('%.2f', dir_arith)::DOUBLE + 0.0 END - 360.0 ELSE CASE WHEN isfinite(dir_arith) THEN printf('%.2f', dir_arith)::DOUBLE + 0.0 END END AS wind_direction_degrees,
  CASE WHEN dir_arith IS NOT NULL THEN ['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'][((floor((round(dir_arith, 6) + 11.25)/22.5)::BIGINT % 16 + 16) % 16) + 1] END AS wind_direction_cardinal,
  battery AS device_battery_status,
  CASE WHEN isfinite(noise) THEN printf('%.2f', noise)::DOUBLE + 0.0 END AS device_noise,
  CASE WHEN isfinite(rssi) THEN printf('%.2f', rssi)::DOUBLE + 0.0 END AS device_rssi,
  CASE WHEN isfinite(snr) THEN printf('%.2f', snr)::DOUBLE + 0.0 END AS device_snr,
  m.device_modulation,
  CASE WHEN isfinite(f1) THEN printf('%.2f', f1)::DOUBLE + 0.0 END AS device_frequency_1,
  CASE WHEN isfinite(f2) THEN printf('%.2f', f2)::DOUBLE + 0.0 END AS device_frequency_2
FROM g LEFT JOIN m ON g.device_id = m.device_id AND g.tick_s = m.tick_s
