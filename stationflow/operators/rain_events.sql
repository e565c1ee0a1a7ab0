-- Wet spells of each station: rain less than six hours after the last belongs to the same one.
-- key: device_id, started_at
WITH counters AS (
  SELECT device_id, reading_id, timestamp_unix AS t, rainfall_mm_accumulated_since_boot AS counter,
    lag(rainfall_mm_accumulated_since_boot) OVER w AS previous, lag(timestamp_unix) OVER w AS previous_t
  FROM readings WHERE rainfall_mm_accumulated_since_boot IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY timestamp_unix, reading_id)
), wet AS (
  SELECT device_id, reading_id, t,
    printf('%.2f', CASE WHEN counter >= previous THEN counter - previous ELSE counter END)::DOUBLE AS rain
  FROM counters WHERE t - previous_t <= 3600
), numbered AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY device_id ORDER BY t, reading_id) >= 21600, true) AS first
  FROM wet WHERE rain > 0
), spells AS (
  SELECT *, sum(first::INT) OVER (PARTITION BY device_id ORDER BY t, reading_id) AS spell FROM numbered
), hours AS (
  SELECT *, printf('%.2f', sum(rain) OVER (PARTITION BY device_id, spell ORDER BY t RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW))::DOUBLE AS hour
  FROM spells
), heaviest AS (
  SELECT *, max(hour) OVER (PARTITION BY device_id, spell) AS top FROM hours
)
SELECT device_id, make_timestamp(min(t) * 1000000) AS started_at, make_timestamp(max(t) * 1000000) AS ended_at,
  count(*) AS wet_readings, printf('%.2f', sum(rain))::DOUBLE AS rainfall_mm, max(top) AS heaviest_hour_mm,
  make_timestamp(min(t) FILTER (hour = top) * 1000000) AS heaviest_hour_at
FROM heaviest GROUP BY device_id, spell
