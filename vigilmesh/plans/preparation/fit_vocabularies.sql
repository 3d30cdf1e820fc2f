SELECT
    column_name, val,
    row_number() OVER (PARTITION BY column_name ORDER BY val) - 1 AS code,
    count(*) FILTER (NOT is_test) AS n_train,
    count(*) FILTER (is_test) AS n_test
FROM (
    SELECT is_test, unnest(['f1', 'f2', 'f3']) AS column_name, unnest([f1, f2, f3]) AS val
    FROM (${usable_records})
)
GROUP BY column_name, val
