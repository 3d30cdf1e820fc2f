WITH checked AS (
    SELECT
        *,
        CASE
            WHEN arch IS NULL OR arch NOT IN ('mlp', 'linear') THEN 'bad_arch'
            WHEN [len(tensor) FOR tensor IN tensors]
                IS DISTINCT FROM if(arch = 'mlp', [2624, 64, 2048, 32, 160, 5], [205, 5])
                THEN 'bad_shape'
            WHEN len([x FOR x IN flatten(tensors) IF x IS NULL OR NOT isfinite(x)]) > 0
                THEN 'bad_value'
            WHEN n_examples IS NULL OR n_examples <= 0 THEN 'bad_count'
        END AS fault
    FROM (SELECT *, count(*) AS copies FROM client_updates GROUP BY ALL)
)
SELECT
    *,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN update_id < max(update_id) OVER (PARTITION BY run_id, round_no, client_id, fault)
            THEN 'superseded'
        ELSE 'accepted'
    END AS status
FROM checked
