WITH views AS (
    SELECT *, min(timestamp) FILTER (event_type = 'view') OVER (PARTITION BY session_id, device_type)
                  AS viewed_at
    FROM user_events
    WHERE session_id IS NOT NULL AND timestamp IS NOT NULL
), additions AS (
    SELECT *, min(timestamp) FILTER (event_type = 'basket_add' AND timestamp >= viewed_at)
                  OVER (PARTITION BY session_id, device_type) AS added_at
    FROM views
)
SELECT device_type, count(DISTINCT session_id) AS session_count,
       count(DISTINCT session_id) FILTER (viewed_at IS NOT NULL) AS viewed,
       count(DISTINCT session_id) FILTER (added_at IS NOT NULL) AS added,
       count(DISTINCT session_id) FILTER (event_type = 'buy' AND timestamp >= added_at) AS bought,
       bought / nullif(viewed, 0) AS conversion
FROM additions
GROUP BY device_type
