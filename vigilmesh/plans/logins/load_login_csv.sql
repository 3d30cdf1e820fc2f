SELECT
    file_id, line_no,
    max(val) FILTER (column_name = 'timestamp') AS logged_at,
    max(val) FILTER (column_name = 'username') AS username,
    max(val) FILTER (column_name = 'ip_address') AS ip_address,
    max(${as_long}) FILTER (column_name = 'login_attempts') AS login_attempts,
    max(${as_long}) FILTER (column_name = 'failed_attempts') AS failed_attempts,
    max(val) FILTER (column_name = 'success') AS success
FROM (${csv_fields})
WHERE dataset = 'logins'
GROUP BY file_id, line_no
