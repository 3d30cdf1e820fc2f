SELECT
    run_id,
    coalesce(list(round_no ORDER BY round_no) FILTER (n_accuracies > 0), []) AS rounds,
    coalesce(list(accuracy ORDER BY round_no) FILTER (n_accuracies > 0), []) AS history
FROM (${aggregate_client_evaluations})
GROUP BY run_id
