SELECT
    column_name, row_number() OVER (PARTITION BY column_name ORDER BY min(log_id)) AS place,
    val, min(log_id) AS first_log_id
FROM (
    SELECT
        log_id, unnest(['success', 'username', 'ip_address']) AS column_name,
        unnest([success, username, ip_address]) AS val
    FROM auth_logs
)
GROUP BY column_name, val
