-- Failed delivery attempts as error events.
-- key: response_id
SELECT response_id, sent_at::TIMESTAMP AS logged_at, 'error' AS category, destination, device_id, tick::TIMESTAMP AS tick,
  status, CASE WHEN status IS NOT NULL THEN body ELSE error END AS detail
FROM delivery_responses WHERE NOT (CASE destination
    WHEN 'metoffice' THEN coalesce(status = 200 AND body = '{}', false)
    WHEN 'openweathermap' THEN coalesce(status = 204 AND coalesce(body, '') = '', false)
    WHEN 'pwsweather' THEN coalesce(status = 200 AND body = '{"error":null,"success":true}' || chr(10), false)
    WHEN 'wunderground' THEN coalesce(status = 200 AND body = 'success' || chr(10), false)
    WHEN 'windy' THEN coalesce(status = 200 AND body = 'SUCCESS', false)
    ELSE false END)
