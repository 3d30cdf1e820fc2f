SELECT
    run_id, round_no, actual, sum(n)::BIGINT AS support,
    list(n ORDER BY predicted) AS predicted_counts,
    predicted_counts[actual + 1] / greatest(support, 1) AS class_accuracy
FROM (
    SELECT run_id, round_no, actual, predicted, sum(n)::BIGINT AS n
    FROM (${confusion_matrices})
    GROUP BY ALL
)
GROUP BY run_id, round_no, actual
