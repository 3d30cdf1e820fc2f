WITH per_class AS (
    SELECT
        run_id, code, count(DISTINCT client_id) AS n_clients,
        sum(predicted_counts[code + 1]) FILTER (actual = code) AS hits,
        sum(support) FILTER (actual = code) AS row_sum,
        sum(predicted_counts[code + 1]) AS column_sum
    FROM (${client_class_accuracy_report}), range(5) AS codes (code)
    GROUP BY run_id, code
)
SELECT
    run_id, max(n_clients) AS n_clients, sum(row_sum)::BIGINT AS n,
    sum(hits) / nullif(n, 0) AS accuracy,
    avg(2 * hits / greatest(row_sum + column_sum, 1)) AS macro_f1,
    coalesce(list(${classes}[code + 1] ORDER BY code) FILTER (column_sum = 0), [])
        AS never_predicted
FROM per_class
GROUP BY run_id
