WITH stored AS (${fit_vocabularies}),
merged AS (
    SELECT column_name, val FROM stored
    UNION
    SELECT unnest(['f1', 'f2', 'f3']), unnest([f1, f2, f3]) FROM (${load_connection_files})
)
SELECT
    column_name, val, code AS old_code,
    row_number() OVER (PARTITION BY column_name ORDER BY val) - 1 AS new_code,
    CASE WHEN code IS NULL THEN 'added' WHEN code != new_code THEN 'moved' ELSE 'kept' END AS change
FROM merged
LEFT JOIN stored USING (column_name, val)
