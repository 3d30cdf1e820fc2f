SELECT
    run_id, round_no, arch, tensor_no, pos,
    sum(own_examples * x) / sum(own_examples) AS param,
    count(*) AS n_clients, sum(own_examples)::BIGINT AS n_examples
FROM (${update_values})
GROUP BY run_id, round_no, arch, tensor_no, pos
