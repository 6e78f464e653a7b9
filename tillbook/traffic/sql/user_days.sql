-- The days on which each user was active.
SELECT DISTINCT user_id, timestamp::DATE AS day, min(timestamp::DATE) OVER (PARTITION BY user_id) AS first_day
FROM user_events
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
