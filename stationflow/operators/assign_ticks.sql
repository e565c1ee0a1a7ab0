-- Report tick of every reading (15-minute interval).
-- key: reading_id
SELECT reading_id, device_id, make_timestamp((timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900) * 1000000) AS tick FROM readings
