-- Report keys of every enabled network paired with the station ids.
-- key: destination, device_id, tick, station_id
WITH d AS (
  SELECT destination, coalesce(send_interval_minutes, 15) * 60 AS i FROM destinations
  WHERE enabled AND destination IN ('metoffice', 'openweathermap', 'pwsweather', 'wunderground', 'windy')
),
k AS (SELECT DISTINCT d.destination, r.device_id, r.timestamp_unix + ((-r.timestamp_unix) % d.i + d.i) % d.i AS t FROM readings r, d),
s AS (SELECT DISTINCT destination, device_id, station_id FROM provider_stations)
SELECT k.destination, k.device_id, make_timestamp(k.t * 1000000) AS tick, s.station_id
FROM k JOIN s ON s.destination = k.destination AND s.device_id = k.device_id
