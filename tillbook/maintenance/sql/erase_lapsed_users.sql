WITH marked AS (
    SELECT timestamp::DATE AS event_date, nullif(user_id, '') AS account,
           account IS NOT NULL AND count(*) FILTER (timestamp >= '2023-09-01') OVER (PARTITION BY user_id) = 0
               AS erased
    FROM user_events
)
SELECT event_date,
       count(*) FILTER (erased) AS rows_erased, count(DISTINCT account) FILTER (erased) AS users_erased,
       count(*) FILTER (NOT erased) AS rows_kept, count(DISTINCT account) FILTER (NOT erased) AS users_kept
FROM marked
GROUP BY event_date
