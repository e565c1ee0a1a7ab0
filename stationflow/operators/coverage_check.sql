-- Readings per station and tick with a status, and registered stations with none.
-- key: device_id, tick
WITH ticked AS (SELECT *, timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900 AS tick_s FROM readings)
SELECT device_id, make_timestamp(tick_s * 1000000) AS tick, count(*) AS readings,
  CASE WHEN count(*) >= 20 THEN 'ok' ELSE 'insufficient' END AS status
FROM ticked GROUP BY device_id, tick_s
UNION ALL
SELECT DISTINCT device_id, NULL::TIMESTAMP, 0, 'empty' FROM devices
WHERE device_id NOT IN (SELECT device_id FROM readings WHERE device_id IS NOT NULL)
