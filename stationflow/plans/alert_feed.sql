-- Error and report events as push-notification lines.
-- key: event_id
SELECT event_id,
  CASE WHEN strftime(logged_at::TIMESTAMP, '%f') = '000000' THEN strftime(logged_at::TIMESTAMP, '%Y-%m-%d %H:%M:%S')
       ELSE strftime(logged_at::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%f') END
  || ' ' || CASE category WHEN 'error' THEN '[!]' ELSE '[R]' END || ' ''' || caller || ''': ' || message AS text
FROM log_events WHERE category IN ('error', 'report')
