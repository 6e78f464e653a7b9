WITH cells AS (
    SELECT dataset, file_name, position, header[position] AS column_name,
           if(is_record, fields[position], NULL) AS text
    FROM (SELECT *, generate_subscripts(header, 1) AS position FROM {{upload_lines}} WHERE is_current)
), fits AS (
    SELECT *, regexp_full_match(text, '-?\d+') AS whole,
           regexp_full_match(text, '\d{4}-\d\d-\d\d') AS day,
           regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS moment
    FROM cells
)
SELECT dataset, file_name, position::INT AS position, coalesce(column_name, '') AS column_name,
       count(text) AS value_count,
       CASE count(text)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(text AS INT)) FILTER (whole) THEN 'int'
           WHEN count(try_cast(text AS BIGINT)) FILTER (whole) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
           WHEN count(try_cast(text AS DATE)) FILTER (day) THEN 'date'
           WHEN count(try_cast(text AS TIMESTAMP)) FILTER (moment) THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type
FROM fits
GROUP BY 1, 2, 3, 4
