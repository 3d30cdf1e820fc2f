SELECT
    record_id, site_id, is_test, captured_at, label, category, class_code,
    numbers[1:1] || [
        dense_rank() OVER (ORDER BY f1) - 1,
        dense_rank() OVER (ORDER BY f2) - 1,
        dense_rank() OVER (ORDER BY f3) - 1
    ]::DOUBLE[] || numbers[2:] AS encoded
FROM (SELECT *, list_value(*${numeric_features})::DOUBLE[] AS numbers FROM (${usable_records}))
