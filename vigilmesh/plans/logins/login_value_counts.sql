SELECT
    column_name, val, count(*) AS n, n / sum(n) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, val) AS place
FROM (
    SELECT
        unnest(['success', 'username', 'ip_address']) AS column_name,
        unnest([answer, username, ip_address]) AS val
    FROM (${login_outcomes})
)
WHERE val IS NOT NULL
GROUP BY column_name, val
