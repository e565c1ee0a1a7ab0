-- Rain increments against the newest earlier-stored counter of the station.
-- key: reading_id
WITH p AS (
  SELECT a.reading_id, arg_max(b.rainfall_mm_accumulated_since_boot, (b.timestamp_unix, b.reading_id)) AS prev
  FROM readings a JOIN readings b
    ON a.device_id = b.device_id AND b.reading_id < a.reading_id AND b.rainfall_mm_accumulated_since_boot IS NOT NULL
  GROUP BY a.reading_id
)
SELECT r.reading_id, r.device_id,
  CASE WHEN r.rainfall_mm_accumulated_since_boot IS NULL THEN NULL WHEN p.prev IS NULL THEN 0.0
       ELSE printf('%.2f', r.rainfall_mm_accumulated_since_boot - p.prev)::DOUBLE + 0.0 END AS rainfall_mm
FROM readings r LEFT JOIN p ON r.reading_id = p.reading_id
