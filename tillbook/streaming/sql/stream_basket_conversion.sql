SELECT a.session_id, a.timestamp AS added_at, a.page, min(b.timestamp) AS bought_at,
       bought_at IS NULL AS abandoned
FROM user_events AS a
LEFT JOIN (FROM user_events WHERE event_type = 'buy') AS b
    ON a.session_id = b.session_id
    AND b.timestamp BETWEEN a.timestamp AND a.timestamp + INTERVAL 1800 SECOND
WHERE a.event_type = 'basket_add' AND a.session_id IS NOT NULL AND a.timestamp IS NOT NULL
GROUP BY 1, 2, 3
