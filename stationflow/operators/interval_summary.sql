-- Interval summaries per station and 15-minute tick.
-- key: device_id, tick
WITH ticked AS (SELECT *, timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900 AS tick_s FROM readings),
g AS (
  SELECT device_id, tick_s, count(*) AS readings,
    sum(temperature_c::DECIMAL(18,6))::DOUBLE / count(temperature_c) AS temperature_c, sum(humidity::DECIMAL(18,6))::DOUBLE / count(humidity) AS humidity,
    sum(wind_speed_avg_ms::DECIMAL(18,6))::DOUBLE / count(wind_speed_avg_ms) AS wind_speed_avg_ms, sum(device_noise::DECIMAL(18,6))::DOUBLE / count(device_noise) AS device_noise,
    sum(device_rssi::DECIMAL(18,6))::DOUBLE / count(device_rssi) AS device_rssi, sum(device_snr::DECIMAL(18,6))::DOUBLE / count(device_snr) AS device_snr,
    sum(device_frequency_1::DECIMAL(18,6))::DOUBLE / count(device_frequency_1) AS device_frequency_1, sum(device_frequency_2::DECIMAL(18,6))::DOUBLE / count(device_frequency_2) AS device_frequency_2,
    CASE WHEN count(wind_direction_degrees) > 0
          AND sqrt(sum(sin(radians(wind_direction_degrees)))^2 + sum(cos(radians(wind_direction_degrees)))^2) / count(wind_direction_degrees) >= 1e-9
         THEN (degrees(atan2(sum(sin(radians(wind_direction_degrees))), sum(cos(radians(wind_direction_degrees))))) + 360.0) % 360.0
    END AS wind_direction_degrees,
    sum(rainfall_mm::DECIMAL(18,6))::DOUBLE AS rainfall_mm,
    max(rainfall_mm_accumulated_since_boot) AS rainfall_mm_accumulated_since_boot,
    max(wind_speed_max_ms) AS wind_speed_max_ms, bool_or(device_battery_status) AS device_battery_status
  FROM ticked GROUP BY device_id, tick_s
)
SELECT g.device_id, make_timestamp(g.tick_s * 1000000) AS tick, readings, temperature_c, humidity, wind_speed_avg_ms,
  device_noise, device_rssi, device_snr, device_frequency_1, device_frequency_2, wind_direction_degrees,
  rainfall_mm, rainfall_mm_accumulated_since_boot, wind_speed_max_ms, device_battery_status, m.device_modulation
FROM g LEFT JOIN (SELECT device_id, tick_s, device_modulation FROM (
    SELECT device_id, tick_s, device_modulation,
           row_number() OVER (PARTITION BY device_id, tick_s ORDER BY count(*) DESC, device_modulation) AS k
    FROM ticked WHERE device_modulation IS NOT NULL GROUP BY device_id, tick_s, device_modulation
  ) WHERE k = 1) AS m ON g.device_id = m.device_id AND g.tick_s = m.tick_s
