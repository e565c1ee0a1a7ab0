-- Every Nth report of each enabled network in (tick, device_id) order.
-- key: destination, ordinal
WITH d AS (
  SELECT destination, notify_every AS every, coalesce(send_interval_minutes, 15) * 60 AS i FROM destinations
  WHERE enabled AND notify_every IS NOT NULL
    AND destination IN ('metoffice', 'openweathermap', 'pwsweather', 'wunderground', 'windy')
),
reports AS (
  SELECT destination, every, i, device_id, timestamp_unix + (i - timestamp_unix % i) % i AS t,
    avg(temperature_c) AS temperature_c, avg(humidity) AS humidity
  FROM readings, d GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY destination ORDER BY t, device_id) AS ordinal FROM reports
)
SELECT n.destination, n.ordinal, n.device_id, make_timestamp(n.t * 1000000) AS tick, n.temperature_c, n.humidity,
  coalesce((SELECT sum(r.rainfall_mm) FROM readings r WHERE r.device_id = n.device_id AND r.timestamp_unix <= n.t
    AND r.timestamp_unix > n.t - CASE n.destination WHEN 'metoffice' THEN n.i ELSE 3600 END), 0.0) AS rainfall_mm
FROM numbered n WHERE n.ordinal % n.every = 0
