WITH uploads AS (SELECT *, 43 AS width FROM upload_lines)
SELECT * FROM (${scored_uploads})
