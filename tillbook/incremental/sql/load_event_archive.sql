SELECT timestamp::DATE AS event_date, count(*) FILTER (NOT uploaded) AS history_rows,
       count(*) FILTER (uploaded) AS file_rows, count(DISTINCT user_id) AS unique_users,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM {{all_events}}
GROUP BY 1
