-- The reading store after appending the readings once (reruns add nothing).
-- key: reading_id
SELECT reading_id, device_id, make_timestamp(timestamp_unix * 1000000) AS timestamp, temperature_c, humidity, rainfall_mm,
  rainfall_mm_accumulated_since_boot, wind_speed_max_ms, wind_speed_avg_ms, wind_direction_degrees,
  device_battery_status, device_noise, device_rssi, device_snr, device_modulation, device_frequency_1,
  device_frequency_2, make_timestamp(timestamp_unix * 1000000)::DATE AS date
FROM readings
