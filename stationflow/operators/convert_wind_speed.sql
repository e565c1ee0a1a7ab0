-- Wind speeds in mph, km/h and knots of every reading.
-- key: reading_id
SELECT reading_id, wind_speed_avg_ms*2.2369362920544025 AS avg_mph, wind_speed_avg_ms*3.6 AS avg_kmh, wind_speed_avg_ms*1.943844 AS avg_knots, wind_speed_max_ms*2.2369362920544025 AS max_mph, wind_speed_max_ms*3.6 AS max_kmh, wind_speed_max_ms*1.943844 AS max_knots FROM readings
