WITH classes AS (
    SELECT file_name,
           CASE WHEN len(fields) <> len(header) THEN 'wrong_width'
                WHEN timestamp IS NULL THEN 'bad_timestamp'
                WHEN device_type IS NULL OR event_type IS NULL THEN 'missing_label'
                WHEN user_id IS NULL OR session_id IS NULL THEN 'missing_id'
                ELSE 'sound'
           END AS class
    FROM {{event_records}}
    WHERE is_current
)
SELECT file_name, count(class) AS record_count,
       count(*) FILTER (class = 'wrong_width') AS wrong_width,
       count(*) FILTER (class = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (class = 'missing_label') AS missing_label,
       count(*) FILTER (class = 'missing_id') AS missing_id,
       count(*) FILTER (class = 'sound') AS sound,
       sound * 10 >= record_count * 9 AS accepted
FROM (SELECT DISTINCT file_name FROM events_csv) LEFT JOIN classes USING (file_name)
GROUP BY file_name
