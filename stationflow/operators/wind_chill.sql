-- Wind chill of every reading.
-- key: reading_id
SELECT reading_id, (CASE WHEN (wind_speed_avg_ms) >= 0 THEN 13.12 + 0.6215*(temperature_c) - 11.37*pow(((wind_speed_avg_ms)*3.6), 0.16) + 0.3965*(temperature_c)*pow(((wind_speed_avg_ms)*3.6), 0.16) END) AS wind_chill FROM readings
