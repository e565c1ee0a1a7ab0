-- Whole batch ingest: accepted lines as device-resolved readings with rain increments.
-- key: line_id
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
SELECT * FROM ingested
