SELECT
    label AS attack, category,
    label IN (SELECT label FROM (${usable_records}) WHERE NOT is_test) AS in_training,
    count(*) AS n,
    count(*) FILTER (predicted_label = category) AS n_correct,
    count(*) FILTER (predicted_label != 'normal') AS n_alarms,
    n_correct / n AS recall
FROM (${test_predictions})
WHERE round_no = 3
GROUP BY label, category
