-- Mean wind and bearing over the two minutes before each tick.
-- key: device_id, tick
WITH k AS (SELECT DISTINCT device_id, timestamp_unix + ((-timestamp_unix) % 900 + 900) % 900 AS t FROM readings),
g AS (
  SELECT k.device_id, k.t,
    sum(r.wind_speed_avg_ms::DECIMAL(18,6))::DOUBLE / count(r.wind_speed_avg_ms) AS wind_speed_avg_2m,
    CASE WHEN count(r.wind_direction_degrees) > 0
          AND sqrt(sum(sin(radians(r.wind_direction_degrees)))^2 + sum(cos(radians(r.wind_direction_degrees)))^2) / count(r.wind_direction_degrees) >= 1e-9
         THEN (degrees(atan2(sum(sin(radians(r.wind_direction_degrees))), sum(cos(radians(r.wind_direction_degrees))))) + 360.0) % 360.0
    END AS wind_direction_2m
  FROM k LEFT JOIN readings r ON r.device_id = k.device_id AND r.timestamp_unix > k.t - 120 AND r.timestamp_unix <= k.t
  GROUP BY k.device_id, k.t
)
SELECT device_id, make_timestamp(t * 1000000) AS tick, wind_speed_avg_2m, wind_direction_2m FROM g
