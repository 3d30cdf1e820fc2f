SELECT
    captured_at::DATE AS event_day, hour(captured_at)::INT AS event_hour,
    coalesce(category, 'unmapped') AS category, count(*) AS n, count(DISTINCT site_id) AS n_sites
FROM connections
LEFT JOIN attack_taxonomy ON label = attack
WHERE captured_at IS NOT NULL
GROUP BY ALL
