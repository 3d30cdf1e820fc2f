WITH outputs AS (${usable_outputs})
SELECT run_id, round_no, client_id, actual, predicted, count(output_id) AS n
FROM (
    SELECT *
    FROM
        (SELECT DISTINCT run_id, round_no, client_id FROM outputs),
        range(5) AS matrix_rows (actual),
        range(5) AS matrix_columns (predicted)
)
LEFT JOIN outputs USING (run_id, round_no, client_id, actual, predicted)
GROUP BY ALL
