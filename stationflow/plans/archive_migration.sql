-- Every archive row with its derived columns worked out anew from the stored measures.
-- key: device_id, timestamp
WITH newest AS (
  SELECT * FROM archive_versions QUALIFY row_number() OVER (PARTITION BY device_id, timestamp ORDER BY write_id DESC) = 1
),
g AS (
  SELECT device_id, timestamp::TIMESTAMP AS timestamp,
    temperature_c AS t, humidity AS h, rainfall_mm AS rain, rainfall_mm_accumulated_since_boot AS counter,
    wind_speed_max_ms AS gust, wind_speed_avg_ms AS wind, wind_direction_degrees AS dir_circ, device_battery_status AS battery,
    device_noise AS noise, device_rssi AS rssi, device_snr AS snr, device_modulation AS modulation,
    device_frequency_1 AS f1, device_frequency_2 AS f2
  FROM newest
)
SELECT
  device_id,
  timestamp,
  t AS temperature_c,
  CASE WHEN isfinite((9.0/5.0*(t) + 32.0)) THEN printf('%.2f', (9.0/5.0*(t) + 32.0))::DOUBLE + 0.0 END AS temperature_f,
  CASE WHEN isfinite(((t) + 273.15)) THEN printf('%.2f', ((t) + 273.15))::DOUBLE + 0.0 END AS temperature_k,
  h AS humidity,
  rain AS rainfall_mm,
  CASE WHEN isfinite(rain*0.0393700787) THEN printf('%.2f', rain*0.0393700787)::DOUBLE + 0.0 END AS rainfall_inch,
  counter AS rainfall_mm_accumulated_since_boot,
  CASE WHEN isfinite(counter*0.0393700787) THEN printf('%.2f', counter*0.0393700787)::DOUBLE + 0.0 END AS rainfall_inch_accumulated_since_boot,
  CASE WHEN isfinite((CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END)) THEN printf('%.2f', (CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END))::DOUBLE + 0.0 END AS dew_point_c,
  CASE WHEN isfinite((9.0/5.0*((CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END)) + 32.0)) THEN printf('%.2f', (9.0/5.0*((CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END)) + 32.0))::DOUBLE + 0.0 END AS dew_point_f,
  CASE WHEN isfinite((((CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END)) + 273.15)) THEN printf('%.2f', (((CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END)) + 273.15))::DOUBLE + 0.0 END AS dew_point_k,
  CASE WHEN isfinite(((t - (CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END))*126.0 + 4.0)) THEN printf('%.2f', ((t - (CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END))*126.0 + 4.0))::DOUBLE + 0.0 END AS cloud_base_m,
  CASE WHEN isfinite(((t - (CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END))*126.0 + 4.0)*3.281) THEN printf('%.0f', ((t - (CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END))*126.0 + 4.0)*3.281)::DOUBLE + 0.0 END AS cloud_base_f,
  gust AS wind_speed_max_ms,
  CASE WHEN isfinite(gust*2.2369362920544025) THEN printf('%.2f', gust*2.2369362920544025)::DOUBLE + 0.0 END AS wind_speed_max_mph,
  CASE WHEN isfinite(gust*3.6) THEN printf('%.2f', gust*3.6)::DOUBLE + 0.0 END AS wind_speed_max_kmh,
  CASE WHEN isfinite(gust*1.943844) THEN printf('%.2f', gust*1.943844)::DOUBLE + 0.0 END AS wind_speed_max_knots,
  CASE WHEN gust IS NULL THEN NULL ELSE (CASE WHEN gust >= 0.5 THEN 1 ELSE 0 END + CASE WHEN gust >= 1.5 THEN 1 ELSE 0 END + CASE WHEN gust >= 3.3 THEN 1 ELSE 0 END + CASE WHEN gust >= 5.5 THEN 1 ELSE 0 END + CASE WHEN gust >= 7.9 THEN 1 ELSE 0 END + CASE WHEN gust >= 10.7 THEN 1 ELSE 0 END + CASE WHEN gust >= 13.8 THEN 1 ELSE 0 END + CASE WHEN gust >= 17.1 THEN 1 ELSE 0 END + CASE WHEN gust >= 20.7 THEN 1 ELSE 0 END + CASE WHEN gust >= 24.4 THEN 1 ELSE 0 END + CASE WHEN gust >= 28.4 THEN 1 ELSE 0 END + CASE WHEN gust >= 32.6 THEN 1 ELSE 0 END)::INTEGER END AS wind_speed_max_bft,
  wind AS wind_speed_avg_ms,
  CASE WHEN isfinite(wind*2.2369362920544025) THEN printf('%.2f', wind*2.2369362920544025)::DOUBLE + 0.0 END AS wind_speed_avg_mph,
  CASE WHEN isfinite(wind*3.6) THEN printf('%.2f', wind*3.6)::DOUBLE + 0.0 END AS wind_speed_avg_kmh,
  CASE WHEN isfinite(wind*1.943844) THEN printf('%.2f', wind*1.943844)::DOUBLE + 0.0 END AS wind_speed_avg_knots,
  CASE WHEN wind IS NULL THEN NULL ELSE (CASE WHEN wind >= 0.5 THEN 1 ELSE 0 END + CASE WHEN wind >= 1.5 THEN 1 ELSE 0 END + CASE WHEN wind >= 3.3 THEN 1 ELSE 0 END + CASE WHEN wind >= 5.5 THEN 1 ELSE 0 END + CASE WHEN wind >= 7.9 THEN 1 ELSE 0 END + CASE WHEN wind >= 10.7 THEN 1 ELSE 0 END + CASE WHEN wind >= 13.8 THEN 1 ELSE 0 END + CASE WHEN wind >= 17.1 THEN 1 ELSE 0 END + CASE WHEN wind >= 20.7 THEN 1 ELSE 0 END + CASE WHEN wind >= 24.4 THEN 1 ELSE 0 END + CASE WHEN wind >= 28.4 THEN 1 ELSE 0 END + CASE WHEN wind >= 32.6 THEN 1 ELSE 0 END)::INTEGER END AS wind_speed_avg_bft,
  CASE WHEN isfinite((CASE WHEN (wind) >= 0 THEN 13.12 + 0.6215*(t) - 11.37*pow(((wind)*3.6), 0.16) + 0.3965*(t)*pow(((wind)*3.6), 0.16) END)) THEN printf('%.2f', (CASE WHEN (wind) >= 0 THEN 13.12 + 0.6215*(t) - 11.37*pow(((wind)*3.6), 0.16) + 0.3965*(t)*pow(((wind)*3.6), 0.16) END))::DOUBLE + 0.0 END AS wind_chill,
  (((CASE WHEN (0.5*((9.0/5.0*(t) + 32.0) + 61.0 + ((9.0/5.0*(t) + 32.0) - 68.0)*1.2 + (h)*0.094)) >= 80.0 THEN (-42.379 + 2.04901523*(9.0/5.0*(t) + 32.0) + 10.14333127*(h) - 0.22475541*(9.0/5.0*(t) + 32.0)*(h) - 6.83783e-3*(9.0/5.0*(t) + 32.0)*(9.0/5.0*(t) + 32.0) - 5.481717e-2*(h)*(h) + 1.22874e-3*(9.0/5.0*(t) + 32.0)*(9.0/5.0*(t) + 32.0)*(h) + 8.5282e-4*(9.0/5.0*(t) + 32.0)*(h)*(h) - 1.99e-6*(9.0/5.0*(t) + 32.0)*(9.0/5.0*(t) + 32.0)*(h)*(h)) ELSE (0.5*((9.0/5.0*(t) + 32.0) + 61.0 + ((9.0/5.0*(t) + 32.0) - 68.0)*1.2 + (h)*0.094)) END) - 32.0)*5.0/9.0) AS heat_index,
  dir_circ AS wind_direction_degrees,
  CASE WHEN dir_circ IS NOT NULL THEN ['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'][((floor((round(dir_circ, 6) + 11.25)/22.5)::BIGINT % 16 + 16) % 16) + 1] END AS wind_direction_cardinal,
  battery AS device_battery_status,
  noise AS device_noise,
  rssi AS device_rssi,
  snr AS device_snr,
  modulation AS device_modulation,
  f1 AS device_frequency_1,
  f2 AS device_frequency_2
FROM g
