WITH neurons AS (
    SELECT
        round_no, layer, out_idx,
        list(param::DOUBLE ORDER BY in_idx) FILTER (kind = 'weight') AS weights,
        max(param::DOUBLE) FILTER (kind = 'bias') AS bias
    FROM model_params
    GROUP BY round_no, layer, out_idx
),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS input_no, * FROM inputs),
first_layer AS (
    SELECT
        input_no, round_no,
        list(greatest(list_dot_product(weights, features::DOUBLE[]) + bias, 0) ORDER BY out_idx)
            AS x
    FROM numbered JOIN neurons USING (round_no)
    WHERE layer = 1
    GROUP BY input_no, round_no
),
second_layer AS (
    SELECT
        input_no, round_no,
        list(greatest(list_dot_product(weights, x) + bias, 0) ORDER BY out_idx) AS x
    FROM first_layer JOIN neurons USING (round_no)
    WHERE layer = 2
    GROUP BY input_no, round_no
),
last_layer AS (
    SELECT input_no, list(list_dot_product(weights, x) + bias ORDER BY out_idx) AS logits
    FROM second_layer JOIN neurons USING (round_no)
    WHERE layer = 3
    GROUP BY input_no
)
SELECT
    *,
    list_position(logits, list_max(logits))::BIGINT - 1 AS predicted,
    ${classes}[predicted + 1] AS predicted_label
FROM numbered JOIN last_layer USING (input_no)
