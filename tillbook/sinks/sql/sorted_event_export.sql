SELECT row_number() OVER (
           ORDER BY user_id NULLS FIRST, timestamp NULLS FIRST, session_id NULLS FIRST,
                    event_type NULLS FIRST, page NULLS FIRST, device_type NULLS FIRST
       ) AS position,
       user_id, floor(epoch(timestamp))::BIGINT::VARCHAR AS epoch_seconds,
       session_id, event_type, page, device_type
FROM user_events
