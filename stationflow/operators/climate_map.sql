-- Monthly temperature, humidity and rain on a quarter-degree grid, from stations within 100 km.
-- key: month, lon, lat
WITH counters AS (
  SELECT reading_id, rainfall_mm_accumulated_since_boot AS counter,
    lag(rainfall_mm_accumulated_since_boot) OVER (PARTITION BY device_id ORDER BY timestamp_unix, reading_id) AS previous
  FROM readings WHERE rainfall_mm_accumulated_since_boot IS NOT NULL
),
months AS (
  SELECT r.device_id, date_trunc('month', make_timestamp(timestamp_unix * 1000000))::DATE AS month, avg(temperature_c) AS t, avg(humidity) AS h,
    sum(CASE WHEN counter IS NULL THEN NULL WHEN previous IS NULL THEN 0 WHEN counter >= previous THEN counter - previous ELSE counter END) AS rain
  FROM readings r LEFT JOIN counters c ON r.reading_id = c.reading_id GROUP BY ALL
),
grid AS (SELECT x.range / 4.0::DOUBLE - 179.875 AS lon, y.range / 4.0::DOUBLE - 89.875 AS lat FROM range(1440) x, range(720) y),
near AS (
  SELECT d.device_id, g.lon, g.lat, 2 * 6371 * asin(sqrt(least(1, sin(radians(g.lat - d.lat) / 2)^2
    + cos(radians(d.lat)) * cos(radians(g.lat)) * sin(radians(g.lon - d.lon) / 2)^2))) AS km
  FROM devices d JOIN grid g ON g.lat BETWEEN d.lat - 1 AND d.lat + 1
  WHERE d.lon BETWEEN -180 AND 180 AND d.lat BETWEEN -90 AND 90 AND NOT (d.lon = 0 AND d.lat = 0)
)
SELECT month, lon, lat, count(*) AS stations,
  sum(t / (1 + km * km)) / sum(1 / (1 + km * km)) FILTER (t IS NOT NULL) AS temperature_c,
  sum(h / (1 + km * km)) / sum(1 / (1 + km * km)) FILTER (h IS NOT NULL) AS humidity,
  sum(rain / (1 + km * km)) / sum(1 / (1 + km * km)) FILTER (rain IS NOT NULL) AS rainfall_mm
FROM near JOIN months USING (device_id) WHERE km <= 100 GROUP BY month, lon, lat
