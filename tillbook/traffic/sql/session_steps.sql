-- Each dated page row of a session, with the pages of the rows before and after it.
SELECT session_id, page, lag(page) OVER steps AS previous_page, lead(page) OVER steps AS next_page
FROM user_events
WHERE session_id IS NOT NULL AND timestamp IS NOT NULL AND page IS NOT NULL
WINDOW steps AS (PARTITION BY session_id ORDER BY timestamp, page)
