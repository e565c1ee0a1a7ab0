-- Cloud base in metres and feet of every reading.
-- key: reading_id
SELECT reading_id, ((temperature_c - (CASE WHEN (humidity) > 0 AND (temperature_c) <> -237.7 AND (17.27*(temperature_c)/(237.7 + (temperature_c)) + ln((humidity)/100.0)) <> 17.27 THEN 237.7*(17.27*(temperature_c)/(237.7 + (temperature_c)) + ln((humidity)/100.0))/(17.27 - (17.27*(temperature_c)/(237.7 + (temperature_c)) + ln((humidity)/100.0))) END))*126.0 + 4.0) AS cloud_base_m, ((temperature_c - (CASE WHEN (humidity) > 0 AND (temperature_c) <> -237.7 AND (17.27*(temperature_c)/(237.7 + (temperature_c)) + ln((humidity)/100.0)) <> 17.27 THEN 237.7*(17.27*(temperature_c)/(237.7 + (temperature_c)) + ln((humidity)/100.0))/(17.27 - (17.27*(temperature_c)/(237.7 + (temperature_c)) + ln((humidity)/100.0))) END))*126.0 + 4.0)*3.281 AS cloud_base_ft FROM readings
