WITH records AS (
    SELECT
        file_id, line_no, dataset,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM (SELECT DISTINCT * FROM csv_lines)
    WHERE line != '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
)
SELECT
    file_id, line_no, dataset, column_name,
    if(field IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, field) AS val
FROM (
    SELECT
        file_id, body.line_no, body.dataset, unnest(range(len(body.fields))) AS pos,
        unnest(head.fields) AS column_name, unnest(body.fields) AS field
    FROM records AS body
    JOIN records AS head USING (file_id)
    WHERE head.line_no = 1 AND body.line_no > 1 AND len(head.fields) = len(body.fields)
)
QUALIFY pos = min(pos) OVER (PARTITION BY file_id, column_name)
