-- Whether each delivery attempt was acknowledged.
-- key: response_id
SELECT response_id, destination, device_id, tick::TIMESTAMP AS tick, CASE destination
    WHEN 'metoffice' THEN coalesce(status = 200 AND body = '{}', false)
    WHEN 'openweathermap' THEN coalesce(status = 204 AND coalesce(body, '') = '', false)
    WHEN 'pwsweather' THEN coalesce(status = 200 AND body = '{"error":null,"success":true}' || chr(10), false)
    WHEN 'wunderground' THEN coalesce(status = 200 AND body = 'success' || chr(10), false)
    WHEN 'windy' THEN coalesce(status = 200 AND body = 'SUCCESS', false)
    ELSE false END AS ok FROM delivery_responses
