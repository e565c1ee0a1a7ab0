-- Arithmetic mean bearing per station and tick.
-- key: device_id, tick
WITH ticked AS (SELECT *, timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900 AS tick_s FROM readings)
SELECT device_id, make_timestamp(tick_s * 1000000) AS tick, sum(wind_direction_degrees::DECIMAL(18,6))::DOUBLE / count(wind_direction_degrees) AS wind_direction_degrees
FROM ticked GROUP BY device_id, tick_s
