WITH outputs AS (
    SELECT *, list_max(logits[1:1] || logits[3:5])::DOUBLE - logits[2] AS margin
    FROM (${usable_outputs})
),
areas AS (
    SELECT run_id, round_no, avg((sign(attack.margin - benign.margin) + 1) / 2) AS auc
    FROM outputs AS attack
    JOIN outputs AS benign USING (run_id, round_no)
    WHERE attack.actual != 1 AND benign.actual = 1
    GROUP BY run_id, round_no
)
SELECT
    run_id, round_no,
    count(*) FILTER (actual != 1) AS n_attack,
    count(*) FILTER (actual = 1) AS n_normal,
    avg((predicted != 1)::INT) FILTER (actual != 1) AS detection_rate,
    avg((predicted != 1)::INT) FILTER (actual = 1) AS false_alarm_rate,
    auc
FROM outputs
LEFT JOIN areas USING (run_id, round_no)
GROUP BY run_id, round_no, auc
