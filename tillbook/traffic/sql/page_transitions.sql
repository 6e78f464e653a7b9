SELECT previous_page AS from_page, page AS to_page, count(*) AS move_count,
       count(DISTINCT session_id) AS session_count,
       count(*) / sum(count(*)) OVER (PARTITION BY previous_page) AS move_share
FROM {{session_steps}}
WHERE previous_page <> page
GROUP BY previous_page, page
