WITH outputs AS (
    SELECT
        *, ${loss_weight} AS weight,
        (row_number() OVER (
            PARTITION BY run_id, round_no, client_id ORDER BY output_id
        ) - 1) // 32 AS batch_no
    FROM (${usable_outputs})
),
means AS (
    SELECT
        run_id, round_no, client_id, batch_no IS NULL AS whole,
        count(*) AS n, sum(weight * loss) / sum(weight) AS weighted, avg(loss) AS plain
    FROM outputs
    GROUP BY run_id, round_no, client_id, ROLLUP (batch_no)
)
SELECT
    run_id, round_no, client_id, max(n) AS n, count(*) - 1 AS n_batches,
    avg(weighted) FILTER (NOT whole) AS weighted_batch_loss,
    avg(plain) FILTER (NOT whole) AS plain_batch_loss,
    max(weighted) FILTER (whole) AS weighted_loss,
    max(plain) FILTER (whole) AS plain_loss
FROM means
GROUP BY run_id, round_no, client_id
