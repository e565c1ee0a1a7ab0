-- One lookup row per station key from its lowest device_id.
-- key: model, model_id
SELECT model, model_id, min(device_id) AS device_id, arg_min(lon, device_id) AS lon, arg_min(lat, device_id) AS lat,
  arg_min(location, device_id) AS location, count(*) AS registrations
FROM devices GROUP BY model, model_id
