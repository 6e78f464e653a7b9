WITH records AS (
    SELECT uploaded_at::DATE AS day, timestamp, coalesce(timestamp <= uploaded_at, false) AS valid
    FROM {{event_records}}
    WHERE is_first
), days AS (
    SELECT upload_date,
           (SELECT max(timestamp) FROM records WHERE valid AND day < upload_date) - INTERVAL 2 HOUR
               AS cutoff
    FROM (SELECT DISTINCT min(uploaded_at)::DATE AS upload_date FROM events_csv GROUP BY file_name)
)
SELECT upload_date, cutoff,
       count(*) FILTER (valid AND (cutoff IS NULL OR timestamp >= cutoff)) AS timely_count,
       count(*) FILTER (valid AND timestamp < cutoff) AS late_count,
       count(*) FILTER (NOT valid) AS invalid_count
FROM days LEFT JOIN records ON day = upload_date
GROUP BY upload_date, cutoff
