-- Battery reported good at least once per station and tick.
-- key: device_id, tick
WITH ticked AS (SELECT *, timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900 AS tick_s FROM readings)
SELECT device_id, make_timestamp(tick_s * 1000000) AS tick, bool_or(device_battery_status) AS battery_ok
FROM ticked GROUP BY device_id, tick_s
