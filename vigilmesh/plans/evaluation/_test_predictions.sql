WITH inputs AS (
    SELECT *, class_code AS actual
    FROM (${prepared_records}), (SELECT DISTINCT round_no FROM model_params)
    WHERE is_test
)
SELECT * FROM (${forward_pass})
