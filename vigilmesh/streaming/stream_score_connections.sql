WITH vocabulary AS (${fit_vocabularies}),
checked AS (
    SELECT
        record_id, site_id, 3 AS round_no,
        CASE
            WHEN list_count([f1, f2, f3]) + len([x FOR x IN numbers IF isfinite(x)]) < 41
                THEN 'incomplete'
            WHEN v1.code IS NULL OR v2.code IS NULL OR v3.code IS NULL THEN 'unseen'
            ELSE 'scored'
        END AS status,
        [numbers[1], v1.code, v2.code, v3.code] || numbers[2:] AS encoded
    FROM (SELECT *, list_value(*${numeric_features})::DOUBLE[] AS numbers FROM connections)
    LEFT JOIN vocabulary AS v1 ON v1.column_name = 'f1' AND v1.val = f1
    LEFT JOIN vocabulary AS v2 ON v2.column_name = 'f2' AND v2.val = f2
    LEFT JOIN vocabulary AS v3 ON v3.column_name = 'f3' AND v3.val = f3
),
unscaled AS MATERIALIZED (SELECT * FROM checked WHERE status = 'scored'),
inputs AS (${standardized})
SELECT record_id, site_id, status, predicted_label FROM (${forward_pass})
UNION ALL
SELECT record_id, site_id, status, NULL FROM checked WHERE status != 'scored'
