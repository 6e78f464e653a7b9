WITH names(table_name, column_name) AS (
    SELECT 'sales_data', unnest(['date', 'region', 'product', 'quantity', 'price', 'sales_rep'])
    UNION ALL
    SELECT 'user_events',
           unnest(['user_id', 'event_type', 'timestamp', 'page', 'session_id', 'device_type'])
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (if(price = 0, 0, price) AS price) FROM sales_data))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT COLUMNS(*)::VARCHAR FROM user_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT table_name, column_name, value, count(cells.column_name) AS n,
           column_name NOT IN ('date', 'quantity', 'price', 'timestamp') AS is_text
    FROM names LEFT JOIN cells USING (column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
       count(value) AS distinct_count, max(if(value IS NULL, 0, n)) AS top_count,
       sum(if(value = '', n, 0)) FILTER (is_text)::BIGINT AS empty_count,
       max(length(value)) FILTER (is_text)::INT AS max_length
FROM counts
GROUP BY table_name, column_name
