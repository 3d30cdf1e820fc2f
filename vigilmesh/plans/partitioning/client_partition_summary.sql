SELECT
    client_id, n, class_counts,
    [code FOR code IN range(5) IF class_counts[code + 1] > 0] AS classes,
    n / nullif(sum(n) OVER (), 0) AS weight
FROM (
    SELECT client_id::INT AS client_id, count(record_id) AS n, ${class_counts} AS class_counts
    FROM range(3) AS clients (client_id)
    LEFT JOIN (${label_skew_partition}) USING (client_id)
    GROUP BY client_id
)
