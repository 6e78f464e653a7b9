SELECT user_id, timestamp, floor(epoch(timestamp))::BIGINT::VARCHAR AS epoch_seconds FROM user_events
