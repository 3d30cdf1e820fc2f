WITH codes AS MATERIALIZED (${fit_vocabularies}),
rounds AS (SELECT DISTINCT round_no FROM model_params),
delivered AS MATERIALIZED (
    SELECT
        file_id, line_no, list_position(${classes}, category) - 1 AS actual,
        [f0, c1.code, c2.code, c3.code] || list_value(*COLUMNS('^f([4-9]|[1-4][0-9])$')) AS encoded,
        c1.code + c2.code + c3.code IS NULL AS is_unseen
    FROM (${load_connection_files})
    LEFT JOIN codes AS c1 ON (c1.column_name, c1.val) = ('f1', f1)
    LEFT JOIN codes AS c2 ON (c2.column_name, c2.val) = ('f2', f2)
    LEFT JOIN codes AS c3 ON (c3.column_name, c3.val) = ('f3', f3)
),
unscaled AS (SELECT * FROM delivered, rounds WHERE NOT is_unseen),
inputs AS (${standardized}),
batches AS (
    SELECT
        file_id, round_no, sum(weight * loss) / sum(weight) AS loss,
        list(5 * actual + predicted) AS cells
    FROM (
        SELECT
            *, ${loss} AS loss, ${loss_weight} AS weight,
            (row_number() OVER (PARTITION BY file_id, round_no ORDER BY line_no) - 1) // 32 AS batch
        FROM (${forward_pass})
    )
    GROUP BY file_id, round_no, batch
),
figures AS (
    SELECT file_id, round_no, flatten(list(cells)) AS cells, avg(loss) AS loss
    FROM batches
    GROUP BY file_id, round_no
),
tested AS (
    SELECT file_id, round_no, count(*) FILTER (is_unseen) AS n_unseen
    FROM delivered, rounds
    GROUP BY file_id, round_no
)
SELECT
    file_id, round_no, coalesce(len(cells), 0) AS n, n_unseen,
    [
        [coalesce(len([c FOR c IN cells IF c = 5 * a + p]), 0) FOR p IN range(5)] FOR a IN range(5)
    ] AS matrix,
    len([c FOR c IN cells IF c % 6 = 0]) / len(cells) AS accuracy, loss
FROM tested LEFT JOIN figures USING (file_id, round_no)
