-- The users that are segmented, with their mix of event types.
SELECT user_id, count(*) AS event_count,
       count(*) FILTER (event_type = 'view') / count(*) AS view_share,
       count(*) FILTER (event_type = 'search') / count(*) AS search_share,
       count(*) FILTER (event_type = 'tap') / count(*) AS tap_share,
       count(*) FILTER (event_type = 'scroll') / count(*) AS scroll_share,
       count(*) FILTER (event_type = 'basket_add') / count(*) AS basket_add_share,
       count(*) FILTER (event_type = 'buy') / count(*) AS buy_share
FROM user_events
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) >= 20
