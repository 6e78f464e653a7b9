WITH RECURSIVE members AS (
    SELECT DISTINCT session_id, page FROM user_events WHERE session_id IS NOT NULL AND page IS NOT NULL
), sessions AS (
    SELECT count(DISTINCT session_id) AS n, greatest(n / 200, 5) AS needed FROM members
), common AS (
    SELECT * FROM members QUALIFY count(*) OVER (PARTITION BY page) >= (SELECT needed FROM sessions)
), holders(pages, session_id) AS (
    SELECT [page], session_id FROM common
    UNION ALL
    SELECT list_append(pages, page), session_id
    FROM holders JOIN common USING (session_id)
    WHERE page > pages[-1]
    QUALIFY count(*) OVER (PARTITION BY pages, page) >= (SELECT needed FROM sessions)
)
SELECT pages, len(pages)::INT AS set_size, count(*) AS session_count,
       count(*) / (SELECT n FROM sessions) AS support
FROM holders
WHERE len(pages) > 1
GROUP BY pages
