-- The typed records of every sales upload.
SELECT *,
       fields[list_position(header, 'date')] AS date_text,
       fields[list_position(header, 'quantity')] AS quantity_text,
       fields[list_position(header, 'price')] AS price_text,
       if(regexp_full_match(date_text, '\d{4}-\d\d-\d\d'), try_cast(date_text AS DATE), NULL) AS date,
       fields[list_position(header, 'region')] AS region,
       fields[list_position(header, 'product')] AS product,
       if(regexp_full_match(quantity_text, '-?\d+'), try_cast(quantity_text AS INT), NULL) AS quantity,
       if(regexp_full_match(price_text, '-?\d+(\.\d+)?'), try_cast(price_text AS DOUBLE), NULL) AS price,
       fields[list_position(header, 'sales_rep')] AS sales_rep
FROM {{upload_lines}}
WHERE dataset = 'sales' AND is_record
