WITH present AS (
    SELECT 'connections' AS table_name, (SELECT count(*) FROM connections) AS n_rows, *
    FROM (UNPIVOT (SELECT ${count_present} FROM connections) ON COLUMNS(*))
    UNION ALL
    SELECT 'auth_logs', (SELECT count(*) FROM auth_logs), *
    FROM (UNPIVOT (SELECT ${count_present} FROM auth_logs) ON COLUMNS(*))
    UNION ALL
    SELECT 'net_sessions', (SELECT count(*) FROM net_sessions), *
    FROM (UNPIVOT (SELECT ${count_present} FROM net_sessions) ON COLUMNS(*))
)
SELECT
    present.table_name, column_name, (ordinal_position - 1)::INT AS pos,
    CASE data_type WHEN 'BIGINT' THEN 'long' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END
        AS data_type,
    n_rows, (count(*) OVER (PARTITION BY present.table_name))::INT AS n_columns,
    n_rows - value AS n_missing, value AS n_present
FROM present
JOIN information_schema.columns AS described
    ON described.table_name = present.table_name AND column_name = name
