SELECT
    site_id, count(*) AS n, avg((predicted_label = category)::INT) AS accuracy,
    count(*) FILTER (category != 'normal' AND predicted_label = 'normal') AS n_missed,
    count(*) FILTER (category = 'normal' AND predicted_label != 'normal') AS n_false_alarms
FROM (${test_predictions})
WHERE round_no = 3
GROUP BY site_id
