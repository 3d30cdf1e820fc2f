SELECT
    round_no, category, count(*) AS n,
    count(*) FILTER (earlier != predicted) AS n_changed,
    count(*) FILTER (earlier != actual AND predicted = actual) AS n_fixed,
    count(*) FILTER (earlier = actual AND predicted != actual) AS n_broken
FROM (
    SELECT *, lag(predicted) OVER (PARTITION BY record_id ORDER BY round_no) AS earlier
    FROM (${test_predictions})
)
WHERE earlier IS NOT NULL
GROUP BY round_no, category
