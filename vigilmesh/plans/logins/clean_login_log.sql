SELECT
    log_id, login_attempts, failed_attempts, outcome AS success,
    if(username IS NULL, NULL, dense_rank() OVER (ORDER BY username NULLS LAST) - 1)
        AS username_encoded,
    if(ip_address IS NULL, NULL, dense_rank() OVER (ORDER BY ip_address NULLS LAST) - 1)
        AS ip_encoded
FROM (${login_outcomes})
