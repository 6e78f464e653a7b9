-- The sessions whose purchase is predicted, and whether they bought.
SELECT session_id, count(*) FILTER (event_type = 'buy') > 0 AS bought
FROM user_events
WHERE session_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY session_id
HAVING min(timestamp) >= DATE '2023-11-01'
