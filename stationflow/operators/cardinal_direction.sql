-- Compass point of every bearing.
-- key: reading_id
SELECT reading_id, CASE WHEN wind_direction_degrees IS NOT NULL THEN ['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'][((floor((round(wind_direction_degrees, 6) + 11.25)/22.5)::BIGINT % 16 + 16) % 16) + 1] END AS wind_direction_cardinal FROM readings
