-- Rain increments from the counter in time order per station, resets counted as the new counter.
-- key: reading_id
WITH c AS (
  SELECT reading_id, device_id, timestamp_unix, rainfall_mm_accumulated_since_boot AS counter,
    lag(rainfall_mm_accumulated_since_boot) OVER (PARTITION BY device_id ORDER BY timestamp_unix, reading_id) AS prev
  FROM readings WHERE rainfall_mm_accumulated_since_boot IS NOT NULL
)
SELECT r.reading_id, r.device_id, make_timestamp(r.timestamp_unix * 1000000) AS timestamp,
  CASE WHEN c.counter IS NULL THEN NULL WHEN c.prev IS NULL THEN 0.0
       WHEN c.counter >= c.prev THEN printf('%.2f', c.counter - c.prev)::DOUBLE + 0.0
       ELSE printf('%.2f', c.counter)::DOUBLE + 0.0 END AS rainfall_mm
FROM readings r LEFT JOIN c ON r.reading_id = c.reading_id
