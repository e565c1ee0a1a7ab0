-- Felt temperature of every reading.
-- key: reading_id
SELECT reading_id, CASE WHEN temperature_c IS NULL OR humidity IS NULL OR wind_speed_avg_ms IS NULL THEN NULL WHEN (9.0/5.0*(temperature_c) + 32.0) <= 50.0 AND wind_speed_avg_ms > 3.0 THEN (CASE WHEN (wind_speed_avg_ms) >= 0 THEN 13.12 + 0.6215*(temperature_c) - 11.37*pow(((wind_speed_avg_ms)*3.6), 0.16) + 0.3965*(temperature_c)*pow(((wind_speed_avg_ms)*3.6), 0.16) END) WHEN (9.0/5.0*(temperature_c) + 32.0) >= 80.0 THEN (((CASE WHEN (0.5*((9.0/5.0*(temperature_c) + 32.0) + 61.0 + ((9.0/5.0*(temperature_c) + 32.0) - 68.0)*1.2 + (humidity)*0.094)) >= 80.0 THEN (-42.379 + 2.04901523*(9.0/5.0*(temperature_c) + 32.0) + 10.14333127*(humidity) - 0.22475541*(9.0/5.0*(temperature_c) + 32.0)*(humidity) - 6.83783e-3*(9.0/5.0*(temperature_c) + 32.0)*(9.0/5.0*(temperature_c) + 32.0) - 5.481717e-2*(humidity)*(humidity) + 1.22874e-3*(9.0/5.0*(temperature_c) + 32.0)*(9.0/5.0*(temperature_c) + 32.0)*(humidity) + 8.5282e-4*(9.0/5.0*(temperature_c) + 32.0)*(humidity)*(humidity) - 1.99e-6*(9.0/5.0*(temperature_c) + 32.0)*(9.0/5.0*(temperature_c) + 32.0)*(humidity)*(humidity)) ELSE (0.5*((9.0/5.0*(temperature_c) + 32.0) + 61.0 + ((9.0/5.0*(temperature_c) + 32.0) - 68.0)*1.2 + (humidity)*0.094)) END) - 32.0)*5.0/9.0) ELSE temperature_c END AS feels_like FROM readings
