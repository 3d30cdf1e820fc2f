SELECT
    log_id, nullif(logged_at, '') AS logged_at, nullif(username, '') AS username,
    nullif(ip_address, '') AS ip_address, login_attempts, failed_attempts,
    nullif(success, '') AS success
FROM auth_logs
