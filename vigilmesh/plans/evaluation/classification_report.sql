WITH counts AS (
    SELECT
        run_id, round_no, code,
        count(*) FILTER (actual = code) AS support,
        count(*) FILTER (predicted = code) AS predictions,
        count(*) FILTER (actual = predicted) AS hits
    FROM (${usable_outputs})
    JOIN range(5) AS codes (code) ON code IN (actual, predicted)
    GROUP BY ALL
),
scores AS (
    SELECT
        *, hits / greatest(predictions, 1) AS p, hits / greatest(support, 1) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counts
)
SELECT
    run_id, round_no, ${classes}[code + 1] AS entry, p AS "precision", r AS recall, f AS f1,
    support
FROM scores
UNION ALL
SELECT
    run_id, round_no, unnest(['macro avg', 'weighted avg', 'accuracy']),
    unnest([avg(p), weighted_avg(p, support), sum(hits) / sum(support)]),
    unnest([avg(r), weighted_avg(r, support), sum(hits) / sum(support)]),
    unnest([avg(f), weighted_avg(f, support), sum(hits) / sum(support)]),
    sum(support)::BIGINT
FROM scores
GROUP BY run_id, round_no
