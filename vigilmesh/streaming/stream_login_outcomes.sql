SELECT
    username,
    count(*) FILTER (outcome = 1) AS n_success,
    count(*) FILTER (outcome = 0) AS n_failure,
    count(*) FILTER (outcome IS NULL) AS n_unknown,
    max(log_id) AS last_log_id, last(outcome ORDER BY log_id) AS last_outcome
FROM (${login_outcomes})
WHERE username IS NOT NULL
GROUP BY username
