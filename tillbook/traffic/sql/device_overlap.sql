WITH used AS (
    SELECT user_id, device_type, count(*) OVER (PARTITION BY device_type) AS audience
    FROM (SELECT DISTINCT user_id, device_type FROM user_events WHERE user_id IS NOT NULL)
)
SELECT a.device_type AS device_a, b.device_type AS device_b, a.audience AS users_a,
       b.audience AS users_b, count(*) AS shared_users,
       count(*) / (a.audience + b.audience - count(*)) AS overlap
FROM used AS a JOIN used AS b ON a.user_id = b.user_id AND a.device_type < b.device_type
GROUP BY 1, 2, 3, 4
