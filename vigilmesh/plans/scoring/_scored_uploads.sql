WITH checked AS (${checked_uploads}),
unscaled AS MATERIALIZED (
    SELECT *, 3 AS round_no
    FROM checked
    WHERE has_content AND upload_id NOT IN (SELECT upload_id FROM checked WHERE fault IS NOT NULL)
),
inputs AS (${standardized})
SELECT upload_id, line_no, encoded, predicted_label
FROM (${forward_pass})
