WITH labels(column_name, label) AS (
    SELECT 'region', region FROM sales_data
    UNION ALL SELECT 'device_type', device_type FROM user_events
    UNION ALL SELECT 'event_type', event_type FROM user_events
), counts AS (
    SELECT *, count(*) AS row_count FROM labels WHERE label IS NOT NULL GROUP BY ALL
)
SELECT *, first(label) OVER (variants ORDER BY row_count DESC, label) AS usual_label,
       count(*) OVER variants AS variant_count
FROM counts
WINDOW variants AS (PARTITION BY column_name, lower(nfc_normalize(trim(label, ' '))))
