WITH buys AS (
    SELECT DISTINCT user_id, timestamp AS bought_at
    FROM user_events
    WHERE event_type = 'buy' AND user_id IS NOT NULL AND timestamp IS NOT NULL
), searches AS (
    SELECT * FROM user_events WHERE event_type = 'search' AND page IS NOT NULL
)
SELECT buys.user_id, bought_at, timestamp AS searched_at, page AS search_page
FROM buys LEFT JOIN searches
    ON buys.user_id = searches.user_id AND timestamp BETWEEN bought_at - INTERVAL 7 DAY AND bought_at
QUALIFY row_number() OVER (PARTITION BY buys.user_id, bought_at ORDER BY timestamp DESC, page) = 1
