WITH uploads AS (
    SELECT dataset, file_name, uploaded_at, header IS NOT NULL AS has_header,
           [name FOR name IN coalesce(header, []) IF name IS NOT NULL] AS names,
           if(dataset = 'sales',
              ['date', 'region', 'product', 'quantity', 'price', 'sales_rep'],
              ['user_id', 'event_type', 'timestamp', 'page', 'session_id', 'device_type']) AS declared
    FROM (SELECT DISTINCT dataset, file_name, uploaded_at FROM {{upload_log}})
    LEFT JOIN (FROM {{upload_lines}} WHERE NOT is_record) USING (dataset, file_name, uploaded_at)
)
SELECT dataset, file_name, uploaded_at, has_header,
       coalesce(array_to_string([n FOR n IN declared IF NOT list_contains(names, n)], ','), '')
           AS missing_columns,
       coalesce(array_to_string([n FOR n IN names IF NOT list_contains(declared, n)], ','), '')
           AS extra_columns,
       [n FOR n IN names IF list_contains(declared, n)]
           <> [n FOR n IN declared IF list_contains(names, n)] AS reordered
FROM uploads
