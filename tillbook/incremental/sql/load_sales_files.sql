SELECT file_name, date, region, product, quantity, price, sales_rep
FROM {{sales_records}}
WHERE is_current
