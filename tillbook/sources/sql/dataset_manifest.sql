SELECT dataset, file_name, count(DISTINCT uploaded_at) AS upload_count,
       max(uploaded_at) AS uploaded_at,
       coalesce(sum(strlen(line) + 1) FILTER (is_current), 0)::BIGINT AS size_bytes,
       greatest(count(*) FILTER (is_current AND NOT regexp_full_match(line, ' *\r?')) - 1, 0)
           AS record_count
FROM {{upload_log}}
GROUP BY dataset, file_name
