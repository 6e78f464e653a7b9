WITH reach AS (
    SELECT page, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
           count(DISTINCT session_id) AS unique_sessions
    FROM user_events
    WHERE page IS NOT NULL
    GROUP BY page
), ends AS (
    SELECT page, count(*) FILTER (previous_page IS NULL) AS entries,
           count(*) FILTER (next_page IS NULL) AS exits,
           count(*) FILTER (previous_page IS NULL AND pages = 1) AS bounces
    FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY session_id) AS pages FROM {{session_steps}})
    GROUP BY page
)
SELECT reach.*, coalesce(entries, 0) AS entry_count, coalesce(exits, 0) AS exit_count,
       coalesce(bounces, 0) AS bounce_count
FROM reach LEFT JOIN ends USING (page)
