SELECT
    round_no, layer, kind,
    count(DISTINCT out_idx)::INT AS n_out, count(DISTINCT in_idx)::INT AS n_in,
    list(param ORDER BY out_idx, in_idx) AS params
FROM model_params
GROUP BY round_no, layer, kind
