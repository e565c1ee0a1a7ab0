-- Temperatures, strongest gust and rain by local calendar day, month and year.
-- key: device_id, period, period_start
WITH c AS (
  SELECT reading_id, rainfall_mm_accumulated_since_boot AS counter,
    lag(rainfall_mm_accumulated_since_boot) OVER (PARTITION BY device_id ORDER BY timestamp_unix, reading_id) AS prev
  FROM readings WHERE rainfall_mm_accumulated_since_boot IS NOT NULL
),
local AS (
  SELECT r.*, (to_timestamp(r.timestamp_unix) AT TIME ZONE 'Europe/Berlin')::DATE AS day,
    CASE WHEN c.counter IS NULL THEN NULL WHEN c.prev IS NULL THEN 0.0
         WHEN c.counter >= c.prev THEN c.counter - c.prev ELSE c.counter END AS mm
  FROM readings r LEFT JOIN c ON r.reading_id = c.reading_id
),
periods AS (
  SELECT 'day' AS period, day AS period_start, * FROM local
  UNION ALL SELECT 'month', date_trunc('month', day)::DATE, * FROM local
  UNION ALL SELECT 'year', date_trunc('year', day)::DATE, * FROM local
)
SELECT device_id, period, period_start, count(*) AS readings, min(temperature_c) AS temperature_min_c,
  avg(temperature_c) AS temperature_mean_c, max(temperature_c) AS temperature_max_c,
  max(wind_speed_max_ms) AS wind_speed_max_ms, sum(mm) AS rainfall_mm
FROM periods GROUP BY device_id, period, period_start
