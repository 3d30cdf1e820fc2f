WITH runs AS (
    SELECT
        run_id,
        count(*) FILTER (file_name = 'accuracy_history.json') AS n_histories,
        count(*) FILTER (
            regexp_full_match(file_name, 'confusion_client_(0|[1-9][0-9]{0,17})\.json')
        ) AS n_confusions,
        count(file_name) AS n_files,
        any_value(from_json(document, '["DOUBLE"]')) FILTER (file_name = 'accuracy_history.json')
            AS entries
    FROM (${current_files})
    GROUP BY run_id
),
readable AS (
    SELECT run_id, count(*) AS n, avg(accuracy) AS matrix_accuracy
    FROM (
        SELECT run_id, sum(predicted_counts[actual + 1]) / nullif(sum(support), 0) AS accuracy
        FROM (${client_class_accuracy_report})
        GROUP BY run_id, client_id
    )
    GROUP BY run_id
)
SELECT
    run_id,
    CASE
        WHEN n_histories = 0 THEN 'missing'
        WHEN list_count(entries) = len(entries) THEN 'read'
        ELSE 'unreadable'
    END AS history_status,
    if(history_status = 'read', entries, NULL) AS history,
    coalesce(n, 0) AS n_matrices, n_confusions - n_matrices AS n_unreadable,
    n_files - n_histories - n_confusions AS n_stray,
    matrix_accuracy, history[-1] - matrix_accuracy AS gap
FROM runs LEFT JOIN readable USING (run_id)
