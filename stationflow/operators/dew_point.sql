-- Dew point (b = 237.7) of every reading.
-- key: reading_id
SELECT reading_id, (CASE WHEN (humidity) > 0 AND (temperature_c) <> -237.7 AND (17.27*(temperature_c)/(237.7 + (temperature_c)) + ln((humidity)/100.0)) <> 17.27 THEN 237.7*(17.27*(temperature_c)/(237.7 + (temperature_c)) + ln((humidity)/100.0))/(17.27 - (17.27*(temperature_c)/(237.7 + (temperature_c)) + ln((humidity)/100.0))) END) AS dew_point_c FROM readings
