SELECT run_id, round_no, arch, tensor_no, list(param ORDER BY pos) AS params, n_clients, n_examples
FROM (${aggregate_client_updates})
GROUP BY ALL
