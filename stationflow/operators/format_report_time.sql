-- The three time formats of every report tick.
-- key: tick
SELECT DISTINCT make_timestamp((timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900) * 1000000) AS tick,
  strftime(make_timestamp((timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900) * 1000000), '%Y-%m-%d %H:%M:%S') AS text_time,
  strftime(make_timestamp((timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900) * 1000000), '%Y-%m-%dT%H:%M:%S.%f') AS iso_time,
  (timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900) AS epoch_seconds
FROM readings
