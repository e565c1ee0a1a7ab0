-- Circular mean bearing per station and tick.
-- key: device_id, tick
WITH ticked AS (SELECT *, timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900 AS tick_s FROM readings)
SELECT device_id, make_timestamp(tick_s * 1000000) AS tick, CASE WHEN count(wind_direction_degrees) > 0
          AND sqrt(sum(sin(radians(wind_direction_degrees)))^2 + sum(cos(radians(wind_direction_degrees)))^2) / count(wind_direction_degrees) >= 1e-9
         THEN (degrees(atan2(sum(sin(radians(wind_direction_degrees))), sum(cos(radians(wind_direction_degrees))))) + 360.0) % 360.0
    END AS wind_direction_degrees
FROM ticked GROUP BY device_id, tick_s
