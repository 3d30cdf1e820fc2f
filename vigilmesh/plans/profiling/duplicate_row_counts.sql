WITH contents AS (
    SELECT 'connections' AS table_name, copies
    FROM (SELECT COLUMNS('^(f[0-9]+|label)$'), count(*) AS copies FROM connections GROUP BY ALL)
    UNION ALL
    SELECT 'auth_logs', copies
    FROM (SELECT * EXCLUDE (log_id), count(*) AS copies FROM auth_logs GROUP BY ALL)
    UNION ALL
    SELECT 'net_sessions', copies
    FROM (SELECT *, count(*) AS copies FROM net_sessions GROUP BY ALL)
)
SELECT
    table_name, coalesce(sum(copies), 0)::BIGINT AS n_rows, count(copies) AS n_distinct,
    n_rows - n_distinct AS n_duplicates, coalesce(max(copies), 0) AS largest_group
FROM (SELECT unnest(['connections', 'auth_logs', 'net_sessions']) AS table_name)
LEFT JOIN contents USING (table_name)
GROUP BY table_name
