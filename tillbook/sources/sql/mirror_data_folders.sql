WITH uploads AS (
    SELECT dataset, file_name, uploaded_at, coalesce(string_agg(line || chr(10), '' ORDER BY line_no), '') AS content
    FROM {{upload_log}}
    GROUP BY dataset, file_name, uploaded_at
), files AS (
    SELECT dataset, file_name, arg_max(content, uploaded_at) AS latest,
           arg_max(content, uploaded_at) FILTER (uploaded_at < '2023-12-09') AS earlier
    FROM uploads
    GROUP BY dataset, file_name
)
SELECT dataset, file_name,
       CASE WHEN earlier IS NULL THEN 'added' WHEN earlier = latest THEN 'kept' ELSE 'replaced' END AS action,
       strlen(latest) AS size_bytes, sha256(latest) AS sha256
FROM files
