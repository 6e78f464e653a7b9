-- Every non-blank line, split into fields, with the header of its upload.
WITH contents AS (
    SELECT *, regexp_replace(line, '\r$', '') AS content FROM {{upload_log}}
), split AS (
    SELECT *, [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM contents
    WHERE replace(content, ' ', '') <> ''
)
SELECT *, first(fields) OVER upload AS header, row_number() OVER upload > 1 AS is_record
FROM split
WINDOW upload AS (PARTITION BY dataset, file_name, uploaded_at ORDER BY line_no)
