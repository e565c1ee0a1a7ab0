-- Every derived metric of every reading.
-- key: reading_id
SELECT reading_id, (9.0/5.0*(temperature_c) + 32.0) AS temperature_f, ((temperature_c) + 273.15) AS temperature_k, (CASE WHEN (humidity) > 0 AND (temperature_c) <> -237.7 AND (17.27*(temperature_c)/(237.7 + (temperature_c)) + ln((humidity)/100.0)) <> 17.27 THEN 237.7*(17.27*(temperature_c)/(237.7 + (temperature_c)) + ln((humidity)/100.0))/(17.27 - (17.27*(temperature_c)/(237.7 + (temperature_c)) + ln((humidity)/100.0))) END) AS dew_point_c,
  ((temperature_c - (CASE WHEN (humidity) > 0 AND (temperature_c) <> -237.7 AND (17.27*(temperature_c)/(237.7 + (temperature_c)) + ln((humidity)/100.0)) <> 17.27 THEN 237.7*(17.27*(temperature_c)/(237.7 + (temperature_c)) + ln((humidity)/100.0))/(17.27 - (17.27*(temperature_c)/(237.7 + (temperature_c)) + ln((humidity)/100.0))) END))*126.0 + 4.0) AS cloud_base_m, (CASE WHEN (wind_speed_avg_ms) >= 0 THEN 13.12 + 0.6215*(temperature_c) - 11.37*pow(((wind_speed_avg_ms)*3.6), 0.16) + 0.3965*(temperature_c)*pow(((wind_speed_avg_ms)*3.6), 0.16) END) AS wind_chill, (((CASE WHEN (0.5*((9.0/5.0*(temperature_c) + 32.0) + 61.0 + ((9.0/5.0*(temperature_c) + 32.0) - 68.0)*1.2 + (humidity)*0.094)) >= 80.0 THEN (-42.379 + 2.04901523*(9.0/5.0*(temperature_c) + 32.0) + 10.14333127*(humidity) - 0.22475541*(9.0/5.0*(temperature_c) + 32.0)*(humidity) - 6.83783e-3*(9.0/5.0*(temperature_c) + 32.0)*(9.0/5.0*(temperature_c) + 32.0) - 5.481717e-2*(humidity)*(humidity) + 1.22874e-3*(9.0/5.0*(temperature_c) + 32.0)*(9.0/5.0*(temperature_c) + 32.0)*(humidity) + 8.5282e-4*(9.0/5.0*(temperature_c) + 32.0)*(humidity)*(humidity) - 1.99e-6*(9.0/5.0*(temperature_c) + 32.0)*(9.0/5.0*(temperature_c) + 32.0)*(humidity)*(humidity)) ELSE (0.5*((9.0/5.0*(temperature_c) + 32.0) + 61.0 + ((9.0/5.0*(temperature_c) + 32.0) - 68.0)*1.2 + (humidity)*0.094)) END) - 32.0)*5.0/9.0) AS heat_index,
  CASE WHEN temperature_c IS NULL OR humidity IS NULL OR wind_speed_avg_ms IS NULL THEN NULL WHEN (9.0/5.0*(temperature_c) + 32.0) <= 50.0 AND wind_speed_avg_ms > 3.0 THEN (CASE WHEN (wind_speed_avg_ms) >= 0 THEN 13.12 + 0.6215*(temperature_c) - 11.37*pow(((wind_speed_avg_ms)*3.6), 0.16) + 0.3965*(temperature_c)*pow(((wind_speed_avg_ms)*3.6), 0.16) END) WHEN (9.0/5.0*(temperature_c) + 32.0) >= 80.0 THEN (((CASE WHEN (0.5*((9.0/5.0*(temperature_c) + 32.0) + 61.0 + ((9.0/5.0*(temperature_c) + 32.0) - 68.0)*1.2 + (humidity)*0.094)) >= 80.0 THEN (-42.379 + 2.04901523*(9.0/5.0*(temperature_c) + 32.0) + 10.14333127*(humidity) - 0.22475541*(9.0/5.0*(temperature_c) + 32.0)*(humidity) - 6.83783e-3*(9.0/5.0*(temperature_c) + 32.0)*(9.0/5.0*(temperature_c) + 32.0) - 5.481717e-2*(humidity)*(humidity) + 1.22874e-3*(9.0/5.0*(temperature_c) + 32.0)*(9.0/5.0*(temperature_c) + 32.0)*(humidity) + 8.5282e-4*(9.0/5.0*(temperature_c) + 32.0)*(humidity)*(humidity) - 1.99e-6*(9.0/5.0*(temperature_c) + 32.0)*(9.0/5.0*(temperature_c) + 32.0)*(humidity)*(humidity)) ELSE (0.5*((9.0/5.0*(temperature_c) + 32.0) + 61.0 + ((9.0/5.0*(temperature_c) + 32.0) - 68.0)*1.2 + (humidity)*0.094)) END) - 32.0)*5.0/9.0) ELSE temperature_c END AS feels_like, CASE WHEN wind_speed_avg_ms IS NULL THEN NULL ELSE (CASE WHEN wind_speed_avg_ms >= 0.5 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 1.5 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 3.3 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 5.5 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 7.9 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 10.7 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 13.8 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 17.1 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 20.7 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 24.4 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 28.4 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 32.6 THEN 1 ELSE 0 END)::INTEGER END AS avg_bft, CASE WHEN wind_speed_max_ms IS NULL THEN NULL ELSE (CASE WHEN wind_speed_max_ms >= 0.5 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 1.5 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 3.3 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 5.5 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 7.9 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 10.7 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 13.8 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 17.1 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 20.7 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 24.4 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 28.4 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 32.6 THEN 1 ELSE 0 END)::INTEGER END AS max_bft,
  CASE WHEN wind_direction_degrees IS NOT NULL THEN ['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'][((floor((round(wind_direction_degrees, 6) + 11.25)/22.5)::BIGINT % 16 + 16) % 16) + 1] END AS wind_direction_cardinal
FROM readings
