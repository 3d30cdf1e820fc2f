SELECT
    run_id, round_no, client_id, update_id,
    max(own_examples / n_examples) AS weight,
    sqrt(sum((x - param) ^ 2)) AS distance,
    sum(x * param) / nullif(sqrt(sum(x * x) * sum(param * param)), 0) AS cosine
FROM (${update_values})
JOIN (${aggregate_client_updates}) USING (run_id, round_no, arch, tensor_no, pos)
GROUP BY run_id, round_no, client_id, update_id
