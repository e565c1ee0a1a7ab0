-- Gaps of at least 15 minutes between consecutive distinct reading times.
-- key: device_id, silent_from
WITH t AS (SELECT DISTINCT device_id, timestamp_unix AS s FROM readings),
n AS (SELECT device_id, s, lead(s) OVER (PARTITION BY device_id ORDER BY s) AS nxt FROM t)
SELECT device_id, make_timestamp(s * 1000000) AS silent_from, make_timestamp(nxt * 1000000) AS silent_until,
  nxt - s AS seconds
FROM n WHERE nxt - s >= 900
