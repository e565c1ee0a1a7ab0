-- Daily mean temperature of each placed station beside its five nearest neighbours that day.
-- key: device_id, day
WITH days AS (
  SELECT r.device_id, make_timestamp(timestamp_unix * 1000000)::DATE AS day, any_value(lon) AS lon, any_value(lat) AS lat,
    sum(temperature_c::DECIMAL(18,6))::DOUBLE / count(temperature_c) AS t
  FROM readings r JOIN devices d ON r.device_id = d.device_id
  WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)
  GROUP BY ALL HAVING count(temperature_c) > 0
),
pairs AS (
  SELECT a.device_id, a.day, a.t, b.device_id AS other, b.t AS other_t,
    2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2)^2
      + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2)^2))) AS km
  FROM days a JOIN days b ON a.day = b.day AND a.device_id <> b.device_id
),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY device_id, day ORDER BY km, other) <= 5),
sorted AS (
  SELECT device_id, day, any_value(t) AS t, count(*) AS n, max(km) AS km, list_sort(list(other_t)) AS others
  FROM nearest GROUP BY device_id, day
)
SELECT device_id, day, t AS temperature_c, n AS neighbours, printf('%.1f', km)::DOUBLE AS farthest_km,
  (others[(n + 1) // 2] + others[n // 2 + 1]) / 2 AS neighbour_median_c,
  printf('%.2f', t - neighbour_median_c)::DOUBLE + 0.0 AS difference_c
FROM sorted
