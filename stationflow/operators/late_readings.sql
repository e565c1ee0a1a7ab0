-- Accepted messages older than the newest message that arrived before them.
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
),
m AS (SELECT line_id, id_text AS model_id, CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?') THEN date_trunc('second', time_text::TIMESTAMPTZ)::TIMESTAMP END AS timestamp, received_at FROM a WHERE accepted),
r AS (SELECT *, max(timestamp) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM m)
SELECT line_id, model_id, timestamp, (epoch(newest) - epoch(timestamp))::BIGINT AS lag_seconds,
  floor(epoch(received_at::TIMESTAMP) - epoch(timestamp))::BIGINT AS arrival_delay_seconds
FROM r WHERE timestamp < newest
