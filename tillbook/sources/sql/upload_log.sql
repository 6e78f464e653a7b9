-- The lines of both datasets' uploads, marked by which version of their file they belong to.
SELECT *,
       uploaded_at = max(uploaded_at) OVER file AS is_current,
       uploaded_at = min(uploaded_at) OVER file AS is_first
FROM (SELECT 'sales' AS dataset, * FROM sales_csv UNION ALL SELECT 'events', * FROM events_csv)
WINDOW file AS (PARTITION BY dataset, file_name)
