SELECT session_id, count(*) AS event_count, count(*) FILTER (event_type = 'buy') AS buy_count,
       count(DISTINCT user_id) AS user_count, count(DISTINCT device_type) AS device_count,
       count(DISTINCT page) AS page_count, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds,
       first(page ORDER BY timestamp, page) FILTER (timestamp IS NOT NULL AND page IS NOT NULL)
           AS landing_page
FROM user_events
WHERE session_id IS NOT NULL
GROUP BY session_id
