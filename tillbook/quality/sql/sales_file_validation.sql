SELECT file_name, line_no,
       CASE WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN date_text IS NULL THEN 'missing_date'
            WHEN date IS NULL THEN 'unreadable_date'
            WHEN region IS NULL THEN 'missing_region'
            WHEN quantity_text IS NULL THEN 'missing_quantity'
            WHEN quantity IS NULL THEN 'unreadable_quantity'
            WHEN price_text IS NULL THEN 'missing_price'
            WHEN price IS NULL THEN 'unreadable_price'
       END AS reason,
       line
FROM {{sales_records}}
WHERE is_current AND reason IS NOT NULL
