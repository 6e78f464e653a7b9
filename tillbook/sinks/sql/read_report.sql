-- CSV does not keep the difference between an empty string and null.
SELECT * REPLACE (nullif(device_type, '') AS device_type, nullif(event_type, '') AS event_type)
FROM {{history_device_counts}}
