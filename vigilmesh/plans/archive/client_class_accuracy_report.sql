WITH matrices AS MATERIALIZED (
    SELECT *
    FROM (SELECT *, from_json(document, '[["DOUBLE"]]') AS matrix FROM (${current_files}))
    WHERE regexp_full_match(file_name, 'confusion_client_(0|[1-9][0-9]{0,17})\.json')
      AND [len(counts) FOR counts IN matrix] IS NOT DISTINCT FROM [5, 5, 5, 5, 5]
      AND len([x FOR x IN flatten(matrix) IF x >= 0 AND x = floor(x) AND x < 2 ^ 63]) = 25
)
SELECT
    run_id, client_id, actual, ${classes}[actual + 1] AS category, predicted_counts,
    list_sum(predicted_counts)::BIGINT AS support,
    predicted_counts[actual + 1] / greatest(support, 1) AS class_accuracy
FROM (
    SELECT
        run_id, regexp_extract(file_name, '[0-9]+')::BIGINT AS client_id,
        unnest(range(5)) AS actual, unnest(matrix)::BIGINT[] AS predicted_counts
    FROM matrices
)
