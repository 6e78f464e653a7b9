WITH delays AS (
    SELECT dataset, file_name, uploaded_at::DATE - date AS delay FROM {{sales_records}} WHERE is_current
    UNION ALL
    SELECT dataset, file_name, uploaded_at::DATE - timestamp::DATE FROM {{event_records}} WHERE is_current
)
SELECT dataset, delay::INT AS delay_days, count(*) AS record_count,
       count(DISTINCT file_name) AS file_count,
       if(delay IS NULL, NULL,
          sum(count(delay)) OVER (PARTITION BY dataset ORDER BY delay)
              / sum(count(delay)) OVER (PARTITION BY dataset)) AS arrived_share
FROM delays
GROUP BY dataset, delay
