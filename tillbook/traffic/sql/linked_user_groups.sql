WITH RECURSIVE seats AS (
    SELECT DISTINCT user_id, nullif(session_id, '') AS session_id FROM user_events WHERE user_id <> ''
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM seats AS a JOIN seats AS b USING (session_id)
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM seats
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id) WHERE other > origin
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
