SELECT
    ip_address, count(*) AS n, count(DISTINCT username) AS n_users,
    count(*) FILTER (outcome = 1) AS n_success,
    count(*) FILTER (outcome = 0) AS n_failure,
    count(*) FILTER (outcome IS NULL) AS n_unknown,
    avg(1 - outcome) AS failure_share
FROM (${login_outcomes})
WHERE ip_address IS NOT NULL
GROUP BY ip_address
