-- Receiver notices with the device text.
-- key: line_id
SELECT line_id, receiver_id, received_at::TIMESTAMP AS received_at, trim(substr(value, 6)) AS device_text
FROM decoder_lines WHERE starts_with(value, 'Found')
