SELECT run_id, unnest(range(len(history)))::INT + 1 AS round_no, unnest(history) AS accuracy
FROM (
    SELECT run_id, from_json(document, '["DOUBLE"]') AS history
    FROM (${current_files})
    WHERE file_name = 'accuracy_history.json'
)
WHERE list_count(history) = len(history)
