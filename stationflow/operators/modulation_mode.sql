-- Most frequent modulation per station and tick, ties to the smallest text.
-- key: device_id, tick
WITH ticked AS (SELECT *, timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900 AS tick_s FROM readings),
keys AS (SELECT DISTINCT device_id, tick_s FROM ticked)
SELECT keys.device_id, make_timestamp(keys.tick_s * 1000000) AS tick, m.device_modulation AS modulation
FROM keys LEFT JOIN (SELECT device_id, tick_s, device_modulation FROM (
    SELECT device_id, tick_s, device_modulation,
           row_number() OVER (PARTITION BY device_id, tick_s ORDER BY count(*) DESC, device_modulation) AS k
    FROM ticked WHERE device_modulation IS NOT NULL GROUP BY device_id, tick_s, device_modulation
  ) WHERE k = 1) AS m ON keys.device_id = m.device_id AND keys.tick_s = m.tick_s
