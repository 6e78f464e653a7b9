-- The typed records of every event upload.
SELECT *,
       fields[list_position(header, 'timestamp')] AS timestamp_text,
       fields[list_position(header, 'user_id')] AS user_id,
       fields[list_position(header, 'event_type')] AS event_type,
       if(regexp_full_match(timestamp_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
          try_cast(timestamp_text AS TIMESTAMP), NULL) AS timestamp,
       fields[list_position(header, 'page')] AS page,
       fields[list_position(header, 'session_id')] AS session_id,
       fields[list_position(header, 'device_type')] AS device_type
FROM {{upload_lines}}
WHERE dataset = 'events' AND is_record
