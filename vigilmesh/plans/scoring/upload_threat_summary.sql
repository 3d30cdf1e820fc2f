WITH scored AS (
    SELECT *, list_position(${classes}, predicted_label) - 1 AS class_code FROM (${score_uploads})
),
leading_threats AS (
    SELECT upload_id, predicted_label AS top_threat
    FROM scored
    WHERE predicted_label != 'normal'
    GROUP BY upload_id, predicted_label
    QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY count(*) DESC, predicted_label) = 1
)
SELECT
    upload_id, count(*) AS n, ${class_counts} AS class_counts,
    avg((predicted_label != 'normal')::INT) AS attack_share,
    top_threat,
    min(line_no) FILTER (predicted_label != 'normal') AS first_attack_line
FROM scored
LEFT JOIN leading_threats USING (upload_id)
GROUP BY upload_id, top_threat
