-- Archive rows of ticks that got readings arriving after the cutoff, recomputed over all lines.
-- key: device_id, timestamp
WITH l AS (
  SELECT line_id, receiver_id, received_at, value,
    coalesce(contains(value, 'time'), false) AS has_time,
    coalesce(json_valid(value), false) AS valid,
    CASE WHEN coalesce(json_valid(value), false) THEN value ELSE 'null' END AS j
  FROM decoder_lines
),
o AS (
  SELECT line_id, json_type(j) = 'OBJECT' AS is_object,
    json_type(j, '$.time') AS k_time,
    json_type(j, '$.model') AS k_model,
    json_type(j, '$.id') AS k_id,
    json_type(j, '$.battery_ok') AS k_battery_ok,
    json_type(j, '$.temperature_C') AS k_temperature_C,
    json_type(j, '$.humidity') AS k_humidity,
    json_type(j, '$.wind_max_m_s') AS k_wind_max_m_s,
    json_type(j, '$.wind_avg_m_s') AS k_wind_avg_m_s,
    json_type(j, '$.wind_dir_deg') AS k_wind_dir_deg,
    json_type(j, '$.rain_mm') AS k_rain_mm,
    json_type(j, '$.mod') AS k_mod,
    json_type(j, '$.freq1') AS k_freq1,
    json_type(j, '$.freq2') AS k_freq2,
    json_type(j, '$.rssi') AS k_rssi,
    json_type(j, '$.snr') AS k_snr,
    json_type(j, '$.noise') AS k_noise,
    json_extract_string(j, '$.model') AS model_text,
    json_extract_string(j, '$.id') AS id_text,
    json_extract_string(j, '$.time') AS time_text
  FROM l
),
p AS (
  SELECT l.*, coalesce(o.is_object, false) AS is_object, o.* EXCLUDE (line_id, is_object),
    CASE WHEN NOT coalesce(o.is_object, false) THEN 'not_json'
         WHEN k_time IS NULL OR k_model IS NULL OR k_id IS NULL OR k_battery_ok IS NULL OR k_temperature_C IS NULL OR k_humidity IS NULL OR k_wind_max_m_s IS NULL OR k_wind_avg_m_s IS NULL OR k_wind_dir_deg IS NULL OR k_rain_mm IS NULL OR k_mod IS NULL OR k_freq1 IS NULL OR k_freq2 IS NULL OR k_rssi IS NULL OR k_snr IS NULL OR k_noise IS NULL THEN 'missing_field'
         WHEN NOT coalesce(k_time = 'VARCHAR', false) OR NOT coalesce(k_model = 'VARCHAR', false) OR NOT coalesce(k_id = 'VARCHAR' OR k_id IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR NOT coalesce(k_battery_ok IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR NOT coalesce(k_temperature_C IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR NOT coalesce(k_humidity IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR NOT coalesce(k_wind_max_m_s IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR NOT coalesce(k_wind_avg_m_s IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR NOT coalesce(k_wind_dir_deg IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR NOT coalesce(k_rain_mm IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR NOT coalesce(k_mod = 'VARCHAR', false) OR NOT coalesce(k_freq1 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR NOT coalesce(k_freq2 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR NOT coalesce(k_rssi IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR NOT coalesce(k_snr IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) OR NOT coalesce(k_noise IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) THEN 'bad_type' END AS reason
  FROM l LEFT JOIN o ON l.line_id = o.line_id
),
a AS (
  SELECT *, reason IS NULL AND model_text = 'Bresser-5in1' AND k_model = 'VARCHAR' AS accepted FROM p
)
, n AS (
  SELECT line_id, model_text, id_text, CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?') THEN date_trunc('second', time_text::TIMESTAMPTZ)::TIMESTAMP END AS timestamp,
    CASE WHEN isfinite(json_extract(j, '$.temperature_C')::DOUBLE) THEN printf('%.2f', json_extract(j, '$.temperature_C')::DOUBLE)::DOUBLE + 0.0 END AS temperature_c, json_extract(j, '$.humidity')::DOUBLE AS humidity,
    CASE WHEN isfinite(json_extract(j, '$.rain_mm')::DOUBLE) THEN printf('%.2f', json_extract(j, '$.rain_mm')::DOUBLE)::DOUBLE + 0.0 END AS rainfall_mm_accumulated_since_boot,
    CASE WHEN isfinite(json_extract(j, '$.wind_max_m_s')::DOUBLE) THEN printf('%.4f', json_extract(j, '$.wind_max_m_s')::DOUBLE)::DOUBLE + 0.0 END AS wind_speed_max_ms, CASE WHEN isfinite(json_extract(j, '$.wind_avg_m_s')::DOUBLE) THEN printf('%.4f', json_extract(j, '$.wind_avg_m_s')::DOUBLE)::DOUBLE + 0.0 END AS wind_speed_avg_ms,
    CASE WHEN isfinite(json_extract(j, '$.wind_dir_deg')::DOUBLE) THEN printf('%.2f', json_extract(j, '$.wind_dir_deg')::DOUBLE)::DOUBLE + 0.0 END AS wind_direction_degrees, json_extract(j, '$.battery_ok')::DOUBLE <> 0 AS device_battery_status,
    CASE WHEN isfinite(json_extract(j, '$.noise')::DOUBLE) THEN printf('%.2f', json_extract(j, '$.noise')::DOUBLE)::DOUBLE + 0.0 END AS device_noise, CASE WHEN isfinite(json_extract(j, '$.rssi')::DOUBLE) THEN printf('%.2f', json_extract(j, '$.rssi')::DOUBLE)::DOUBLE + 0.0 END AS device_rssi, CASE WHEN isfinite(json_extract(j, '$.snr')::DOUBLE) THEN printf('%.2f', json_extract(j, '$.snr')::DOUBLE)::DOUBLE + 0.0 END AS device_snr,
    json_extract_string(j, '$.mod') AS device_modulation,
    CASE WHEN isfinite(json_extract(j, '$.freq1')::DOUBLE) THEN printf('%.2f', json_extract(j, '$.freq1')::DOUBLE)::DOUBLE + 0.0 END AS device_frequency_1, CASE WHEN isfinite(json_extract(j, '$.freq2')::DOUBLE) THEN printf('%.2f', json_extract(j, '$.freq2')::DOUBLE)::DOUBLE + 0.0 END AS device_frequency_2
  FROM a WHERE accepted
),
u AS (
  SELECT model_text, id_text, min(line_id) AS first_line FROM n
  WHERE NOT EXISTS (SELECT 1 FROM devices v WHERE v.model = n.model_text AND v.model_id = n.id_text)
  GROUP BY model_text, id_text
),
reg AS (
  SELECT device_id, model, model_id FROM devices
  UNION ALL
  SELECT (SELECT max(device_id) FROM devices) + row_number() OVER (ORDER BY first_line, model_text, id_text),
         model_text, id_text FROM u
),
d AS (SELECT model, model_id, min(device_id) AS device_id FROM reg GROUP BY model, model_id),
x AS (
  SELECT n.*, d.device_id,
    lag(n.rainfall_mm_accumulated_since_boot) OVER (PARTITION BY d.device_id ORDER BY n.timestamp, n.line_id) AS prev
  FROM n JOIN d ON d.model = n.model_text AND d.model_id = n.id_text
),
ingested AS (
  SELECT line_id, device_id, timestamp, temperature_c, humidity,
    CASE WHEN prev IS NULL THEN 0.0
         WHEN rainfall_mm_accumulated_since_boot >= prev THEN CASE WHEN isfinite(rainfall_mm_accumulated_since_boot - prev) THEN printf('%.2f', rainfall_mm_accumulated_since_boot - prev)::DOUBLE + 0.0 END
         ELSE CASE WHEN isfinite(rainfall_mm_accumulated_since_boot) THEN printf('%.2f', rainfall_mm_accumulated_since_boot)::DOUBLE + 0.0 END END AS rainfall_mm,
    rainfall_mm_accumulated_since_boot, wind_speed_max_ms, wind_speed_avg_ms, wind_direction_degrees,
    device_battery_status, device_noise, device_rssi, device_snr, device_modulation, device_frequency_1, device_frequency_2
  FROM x
)
, readings AS (SELECT line_id AS reading_id, device_id, epoch(timestamp)::BIGINT AS timestamp_unix, * EXCLUDE (line_id, device_id, timestamp) FROM ingested),
ticked AS (
  SELECT *, timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900 AS tick_s FROM readings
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
),
aff AS (
  SELECT DISTINCT n.line_id, x.device_id, epoch(n.timestamp)::BIGINT + ((-epoch(n.timestamp)::BIGINT) % 900 + 900) % 900 AS tick_s
  FROM n JOIN x ON x.line_id = n.line_id JOIN a ON a.line_id = n.line_id
  WHERE a.received_at::TIMESTAMP > TIMESTAMP '2025-11-01 00:00:00'
),
keys AS (SELECT DISTINCT device_id, tick_s FROM aff WHERE tick_s <= epoch(TIMESTAMP '2025-11-01 00:00:00'))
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
  CASE WHEN isfinite((CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END)) THEN printf('%.2f', (CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END))::DOUBLE + 0.0 END AS dew_point_c,
  CASE WHEN isfinite((9.0/5.0*((CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END)) + 32.0)) THEN printf('%.2f', (9.0/5.0*((CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END)) + 32.0))::DOUBLE + 0.0 END AS dew_point_f,
  CASE WHEN isfinite((((CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END)) + 273.15)) THEN printf('%.2f', (((CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END)) + 273.15))::DOUBLE + 0.0 END AS dew_point_k,
  CASE WHEN isfinite(((t - (CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END))*126.0 + 4.0)) THEN printf('%.2f', ((t - (CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END))*126.0 + 4.0))::DOUBLE + 0.0 END AS cloud_base_m,
  CASE WHEN isfinite(((t - (CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END))*126.0 + 4.0)*3.281) THEN printf('%.0f', ((t - (CASE WHEN (h) > 0 AND (t) <> -237.7 AND (17.27*(t)/(237.7 + (t)) + ln((h)/100.0)) <> 17.27 THEN 237.7*(17.27*(t)/(237.7 + (t)) + ln((h)/100.0))/(17.27 - (17.27*(t)/(237.7 + (t)) + ln((h)/100.0))) END))*126.0 + 4.0)*3.281)::DOUBLE + 0.0 END AS cloud_base_f,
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
  CASE WHEN isfinite((CASE WHEN (wind) >= 0 THEN 13.12 + 0.6215*(t) - 11.37*pow(((wind)*3.6), 0.16) + 0.3965*(t)*pow(((wind)*3.6), 0.16) END)) THEN printf('%.2f', (CASE WHEN (wind) >= 0 THEN 13.12 + 0.6215*(t) - 11.37*pow(((wind)*3.6), 0.16) + 0.3965*(t)*pow(((wind)*3.6), 0.16) END))::DOUBLE + 0.0 END AS wind_chill,
  (((CASE WHEN (0.5*((9.0/5.0*(t) + 32.0) + 61.0 + ((9.0/5.0*(t) + 32.0) - 68.0)*1.2 + (h)*0.094)) >= 80.0 THEN (-42.379 + 2.04901523*(9.0/5.0*(t) + 32.0) + 10.14333127*(h) - 0.22475541*(9.0/5.0*(t) + 32.0)*(h) - 6.83783e-3*(9.0/5.0*(t) + 32.0)*(9.0/5.0*(t) + 32.0) - 5.481717e-2*(h)*(h) + 1.22874e-3*(9.0/5.0*(t) + 32.0)*(9.0/5.0*(t) + 32.0)*(h) + 8.5282e-4*(9.0/5.0*(t) + 32.0)*(h)*(h) - 1.99e-6*(9.0/5.0*(t) + 32.0)*(9.0/5.0*(t) + 32.0)*(h)*(h)) ELSE (0.5*((9.0/5.0*(t) + 32.0) + 61.0 + ((9.0/5.0*(t) + 32.0) - 68.0)*1.2 + (h)*0.094)) END) - 32.0)*5.0/9.0) AS heat_index,
  CASE WHEN CASE WHEN isfinite(dir_circ) THEN printf('%.2f', dir_circ)::DOUBLE + 0.0 END >= 360.0 THEN CASE WHEN isfinite(dir_circ) THEN printf('%.2f', dir_circ)::DOUBLE + 0.0 END - 360.0 ELSE CASE WHEN isfinite(dir_circ) THEN printf('%.2f', dir_circ)::DOUBLE + 0.0 END END AS wind_direction_degrees,
  CASE WHEN dir_circ IS NOT NULL THEN ['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'][((floor((round(dir_circ, 6) + 11.25)/22.5)::BIGINT % 16 + 16) % 16) + 1] END AS wind_direction_cardinal,
  battery AS device_battery_status,
  CASE WHEN isfinite(noise) THEN printf('%.2f', noise)::DOUBLE + 0.0 END AS device_noise,
  CASE WHEN isfinite(rssi) THEN printf('%.2f', rssi)::DOUBLE + 0.0 END AS device_rssi,
  CASE WHEN isfinite(snr) THEN printf('%.2f', snr)::DOUBLE + 0.0 END AS device_snr,
  m.device_modulation,
  CASE WHEN isfinite(f1) THEN printf('%.2f', f1)::DOUBLE + 0.0 END AS device_frequency_1,
  CASE WHEN isfinite(f2) THEN printf('%.2f', f2)::DOUBLE + 0.0 END AS device_frequency_2
FROM g LEFT JOIN m ON g.device_id = m.device_id AND g.tick_s = m.tick_s
WHERE (g.device_id, g.tick_s) IN (SELECT device_id, tick_s FROM keys)
