-- The users whose return is predicted, and whether they returned.
SELECT user_id, max(timestamp) FILTER (timestamp < DATE '2023-11-01') AS last_seen_at,
       bool_or(timestamp >= DATE '2023-11-01' AND timestamp < DATE '2023-11-29') AS returned
FROM user_events
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING last_seen_at IS NOT NULL
