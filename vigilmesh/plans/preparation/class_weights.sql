SELECT
    class_code, ${classes}[class_code + 1] AS category, count(record_id) AS n,
    1 / nullif(n, 0) AS weight
FROM range(5) AS codes (class_code)
LEFT JOIN (
    SELECT record_id, class_code FROM (${usable_records}) WHERE NOT is_test
) USING (class_code)
GROUP BY class_code
