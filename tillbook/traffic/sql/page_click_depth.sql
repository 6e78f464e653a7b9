WITH RECURSIVE steps AS {{session_steps}}, reached(page, depth) USING KEY (page) AS (
    SELECT DISTINCT page, 0 FROM steps WHERE page = '/'
    UNION ALL
    SELECT DISTINCT steps.page, depth + 1
    FROM reached JOIN steps ON previous_page = reached.page
    WHERE steps.page NOT IN (SELECT page FROM recurring.reached)
)
SELECT DISTINCT page, depth FROM steps LEFT JOIN reached USING (page)
