SELECT * EXCLUDE (tensor), unnest(range(len(tensor)))::INT AS pos, unnest(tensor)::DOUBLE AS x
FROM (
    SELECT
        run_id, round_no, client_id, update_id, arch, n_examples AS own_examples,
        unnest(range(len(tensors)))::INT AS tensor_no, unnest(tensors) AS tensor
    FROM (${checked_updates})
    WHERE status = 'accepted'
)
