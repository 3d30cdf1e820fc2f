SELECT client::INT AS client_id, record_id, class_code
FROM (${usable_records})
JOIN range(3) AS clients (client) ON class_code BETWEEN client AND client + 2
WHERE NOT is_test
