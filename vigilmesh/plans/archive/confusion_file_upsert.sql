SELECT run_id, client_id, round_no, list(counts ORDER BY actual) AS matrix
FROM (
    SELECT run_id, client_id, round_no, actual, list(n ORDER BY predicted) AS counts
    FROM (${confusion_matrices})
    GROUP BY ALL
)
GROUP BY run_id, client_id, round_no
QUALIFY round_no = max(round_no) OVER (PARTITION BY run_id, client_id)
