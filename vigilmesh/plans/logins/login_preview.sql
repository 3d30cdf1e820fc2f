SELECT * FROM auth_logs ORDER BY log_id LIMIT 5
