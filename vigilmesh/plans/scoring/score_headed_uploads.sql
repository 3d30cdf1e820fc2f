WITH uploads AS (
    SELECT *, 41 AS width
    FROM upload_lines
    WHERE line_no != 1 AND upload_id IN (
        SELECT upload_id
        FROM upload_lines
        WHERE line_no = 1 AND line = array_to_string(['f' || i FOR i IN range(41)], ',')
    )
)
SELECT upload_id, line_no, predicted_label FROM (${scored_uploads})
