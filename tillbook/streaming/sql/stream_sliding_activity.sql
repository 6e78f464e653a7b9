WITH windows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM user_events
    WHERE timestamp IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, device_type,
       count(*) AS event_count, count(*) FILTER (event_type = 'buy') AS buy_count
FROM windows
GROUP BY window_start, device_type
