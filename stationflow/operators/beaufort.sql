-- Beaufort force of mean wind and gust.
-- key: reading_id
SELECT reading_id, CASE WHEN wind_speed_avg_ms IS NULL THEN NULL ELSE (CASE WHEN wind_speed_avg_ms >= 0.5 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 1.5 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 3.3 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 5.5 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 7.9 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 10.7 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 13.8 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 17.1 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 20.7 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 24.4 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 28.4 THEN 1 ELSE 0 END + CASE WHEN wind_speed_avg_ms >= 32.6 THEN 1 ELSE 0 END)::INTEGER END AS avg_bft, CASE WHEN wind_speed_max_ms IS NULL THEN NULL ELSE (CASE WHEN wind_speed_max_ms >= 0.5 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 1.5 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 3.3 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 5.5 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 7.9 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 10.7 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 13.8 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 17.1 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 20.7 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 24.4 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 28.4 THEN 1 ELSE 0 END + CASE WHEN wind_speed_max_ms >= 32.6 THEN 1 ELSE 0 END)::INTEGER END AS max_bft FROM readings
