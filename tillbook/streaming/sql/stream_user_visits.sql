WITH pauses AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp)
                  + INTERVAL 1800 SECOND AS after_pause
    FROM user_events
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
), visits AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit
    FROM pauses
)
SELECT user_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS event_count,
       count(*) FILTER (event_type = 'buy') AS buy_count
FROM visits
GROUP BY user_id, visit
