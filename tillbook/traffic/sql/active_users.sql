WITH activity AS {{user_days}}
SELECT date, count(DISTINCT user_id) FILTER (first_day = date) AS new_users,
       count(DISTINCT user_id) FILTER (day = date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT day AS date FROM activity) JOIN activity ON day BETWEEN date - 29 AND date
GROUP BY date
