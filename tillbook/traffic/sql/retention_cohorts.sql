WITH activity AS (
    SELECT user_id, date_trunc('week', first_day)::DATE AS cohort_week,
           ((day - cohort_week) // 7)::INT AS weeks_later
    FROM {{user_days}}
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM activity GROUP BY 1
)
SELECT cohort_week, weeks_later, cohort_size, count(DISTINCT user_id) AS active_users,
       active_users / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
