-- Newest reading of each station.
-- key: device_id
SELECT device_id, arg_max(reading_id, (timestamp_unix, reading_id)) AS reading_id,
  make_timestamp(max(timestamp_unix) * 1000000) AS timestamp,
  arg_max(rainfall_mm_accumulated_since_boot, (timestamp_unix, reading_id)) AS rainfall_mm_accumulated_since_boot
FROM readings GROUP BY device_id
