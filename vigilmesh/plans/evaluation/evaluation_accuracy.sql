WITH per_class AS (
    SELECT
        run_id, round_no, client_id, actual,
        count(predicted) AS support, count(*) FILTER (predicted = actual) AS hits
    FROM (
        SELECT
            DISTINCT run_id, round_no, client_id, actual FROM eval_outputs,
            range(5) AS codes (actual)
    )
    LEFT JOIN (${usable_outputs}) USING (run_id, round_no, client_id, actual)
    GROUP BY ALL
)
SELECT
    run_id, round_no, client_id, sum(support)::BIGINT AS n, sum(hits)::BIGINT AS n_correct,
    n_correct / nullif(n, 0) AS accuracy,
    list(hits / greatest(support, 1) ORDER BY actual) AS class_accuracy
FROM per_class
GROUP BY run_id, round_no, client_id
