WITH vocabulary AS (${fit_vocabularies})
SELECT
    upload_id, line_no,
    coalesce(line != '', FALSE) AS has_content,
    CASE
        WHEN NOT has_content THEN NULL
        WHEN len(fields) != width THEN 'width'
        WHEN v1.code IS NULL OR v2.code IS NULL OR v3.code IS NULL THEN 'unseen'
        WHEN NOT ${has_sound_numbers} THEN 'number'
    END AS fault,
    [TRY_CAST(fields[1] AS DOUBLE), v1.code, v2.code, v3.code]
        || [TRY_CAST(field AS DOUBLE) FOR field IN fields[5:41]] AS encoded
FROM (SELECT DISTINCT *, string_split(line, ',') AS fields FROM uploads)
LEFT JOIN vocabulary AS v1 ON v1.column_name = 'f1' AND v1.val = fields[2]
LEFT JOIN vocabulary AS v2 ON v2.column_name = 'f2' AND v2.val = fields[3]
LEFT JOIN vocabulary AS v3 ON v3.column_name = 'f3' AND v3.val = fields[4]
