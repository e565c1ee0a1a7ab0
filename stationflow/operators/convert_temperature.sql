-- Fahrenheit and Kelvin of every reading.
-- key: reading_id
SELECT reading_id, (9.0/5.0*(temperature_c) + 32.0) AS temperature_f, ((temperature_c) + 273.15) AS temperature_k FROM readings
