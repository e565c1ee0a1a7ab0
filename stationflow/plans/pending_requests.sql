-- Reports with no acknowledged attempt.
-- key: destination, device_id, tick
SELECT destination, device_id, tick::TIMESTAMP AS tick, count(*) AS attempts, max(sent_at)::TIMESTAMP AS last_sent_at,
  arg_max(status, (sent_at, response_id)) AS last_status
FROM delivery_responses GROUP BY destination, device_id, tick HAVING NOT bool_or(CASE destination
    WHEN 'metoffice' THEN coalesce(status = 200 AND body = '{}', false)
    WHEN 'openweathermap' THEN coalesce(status = 204 AND coalesce(body, '') = '', false)
    WHEN 'pwsweather' THEN coalesce(status = 200 AND body = '{"error":null,"success":true}' || chr(10), false)
    WHEN 'wunderground' THEN coalesce(status = 200 AND body = 'success' || chr(10), false)
    WHEN 'windy' THEN coalesce(status = 200 AND body = 'SUCCESS', false)
    ELSE false END)
