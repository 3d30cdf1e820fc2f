SELECT
    run_id, round_no, count(*) AS n_clients,
    count(*) FILTER (isfinite(accuracy)) AS n_accuracies,
    avg(accuracy) FILTER (isfinite(accuracy)) AS accuracy,
    sum(n_examples * loss) FILTER (has_loss) / sum(n_examples) FILTER (has_loss) AS loss
FROM (
    SELECT DISTINCT *, isfinite(loss) AND n_examples > 0 AS has_loss
    FROM client_evaluations
    QUALIFY report_id = max(report_id) OVER (PARTITION BY run_id, round_no, client_id)
)
GROUP BY run_id, round_no
