WITH scored AS (
    SELECT
        round_no, actual, predicted, ${loss} AS loss, ${loss_weight} AS weight,
        (row_number() OVER (PARTITION BY round_no ORDER BY record_id) - 1) // 32 AS batch_no
    FROM (${test_predictions})
),
batches AS (
    SELECT
        round_no, sum(weight * loss) / sum(weight) AS loss,
        count(*) AS n, count(*) FILTER (actual = predicted) AS n_correct
    FROM scored
    GROUP BY round_no, batch_no
),
overall AS (
    SELECT round_no, sum(n_correct) / sum(n) AS accuracy, avg(loss) AS mean_loss
    FROM batches
    GROUP BY round_no
)
SELECT
    round_no, actual, count(class_code) AS support, ${class_counts} AS predicted_counts,
    coalesce(avg((class_code = actual)::INT), 0) AS class_accuracy, accuracy, mean_loss AS loss
FROM (SELECT * FROM overall, range(5) AS codes (actual))
LEFT JOIN (SELECT round_no, actual, predicted AS class_code FROM scored) USING (round_no, actual)
GROUP BY round_no, actual, accuracy, mean_loss
