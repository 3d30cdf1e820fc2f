WITH uploads AS (SELECT *, 43 AS width FROM upload_lines)
SELECT
    upload_id,
    count(*) FILTER (has_content) AS lines,
    count(fault) AS bad_lines,
    min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line,
    arg_min(fault, line_no) FILTER (fault IS NOT NULL) AS reason,
    bad_lines = 0 AS accepted
FROM (${checked_uploads})
GROUP BY upload_id
