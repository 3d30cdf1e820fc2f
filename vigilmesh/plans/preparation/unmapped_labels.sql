SELECT
    is_test,
    row_number() OVER (PARTITION BY is_test ORDER BY label NULLS LAST) AS place,
    label, count(*) AS n, min(record_id) AS first_record_id
FROM connections
ANTI JOIN attack_taxonomy ON label = attack
GROUP BY is_test, label
