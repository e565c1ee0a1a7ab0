-- Cloud base from the whole-degree temperature and the compat dew point.
-- key: reading_id
SELECT reading_id, ((CASE WHEN isfinite(temperature_c) THEN printf('%.0f', temperature_c)::DOUBLE + 0.0 END - (CASE WHEN (humidity) > 0 AND (temperature_c) <> -(237.0/7.0) AND (17.27*(temperature_c)/((237.0/7.0) + (temperature_c)) + ln((humidity)/100.0)) <> 17.27 THEN (237.0/7.0)*(17.27*(temperature_c)/((237.0/7.0) + (temperature_c)) + ln((humidity)/100.0))/(17.27 - (17.27*(temperature_c)/((237.0/7.0) + (temperature_c)) + ln((humidity)/100.0))) END))*126.0 + 4.0) AS cloud_base_m, CASE WHEN isfinite(((CASE WHEN isfinite(temperature_c) THEN printf('%.0f', temperature_c)::DOUBLE + 0.0 END - (CASE WHEN (humidity) > 0 AND (temperature_c) <> -(237.0/7.0) AND (17.27*(temperature_c)/((237.0/7.0) + (temperature_c)) + ln((humidity)/100.0)) <> 17.27 THEN (237.0/7.0)*(17.27*(temperature_c)/((237.0/7.0) + (temperature_c)) + ln((humidity)/100.0))/(17.27 - (17.27*(temperature_c)/((237.0/7.0) + (temperature_c)) + ln((humidity)/100.0))) END))*126.0 + 4.0)*3.281) THEN printf('%.0f', ((CASE WHEN isfinite(temperature_c) THEN printf('%.0f', temperature_c)::DOUBLE + 0.0 END - (CASE WHEN (humidity) > 0 AND (temperature_c) <> -(237.0/7.0) AND (17.27*(temperature_c)/((237.0/7.0) + (temperature_c)) + ln((humidity)/100.0)) <> 17.27 THEN (237.0/7.0)*(17.27*(temperature_c)/((237.0/7.0) + (temperature_c)) + ln((humidity)/100.0))/(17.27 - (17.27*(temperature_c)/((237.0/7.0) + (temperature_c)) + ln((humidity)/100.0))) END))*126.0 + 4.0)*3.281)::DOUBLE + 0.0 END AS cloud_base_ft FROM readings
