-- Interval means and rain per station and 15-minute tick.
-- key: device_id, tick
WITH ticked AS (SELECT *, timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900 AS tick_s FROM readings)
SELECT device_id, make_timestamp(tick_s * 1000000) AS tick, sum(temperature_c::DECIMAL(18,6))::DOUBLE / count(temperature_c) AS temperature_c,
  sum(humidity::DECIMAL(18,6))::DOUBLE / count(humidity) AS humidity, sum(wind_speed_avg_ms::DECIMAL(18,6))::DOUBLE / count(wind_speed_avg_ms) AS wind_speed_avg_ms,
  CASE WHEN count(wind_direction_degrees) > 0
          AND sqrt(sum(sin(radians(wind_direction_degrees)))^2 + sum(cos(radians(wind_direction_degrees)))^2) / count(wind_direction_degrees) >= 1e-9
         THEN (degrees(atan2(sum(sin(radians(wind_direction_degrees))), sum(cos(radians(wind_direction_degrees))))) + 360.0) % 360.0
    END AS wind_direction_degrees, sum(rainfall_mm::DECIMAL(18,6))::DOUBLE AS rainfall_mm
FROM ticked GROUP BY device_id, tick_s
