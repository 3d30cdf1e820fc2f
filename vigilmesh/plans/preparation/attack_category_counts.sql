SELECT
    attack, category, list_position(${classes}, category)::BIGINT - 1 AS class_code,
    count(*) FILTER (NOT is_test) AS n_train,
    count(*) FILTER (is_test) AS n_test,
    n_train = 0 AND n_test > 0 AS test_only
FROM attack_taxonomy
LEFT JOIN connections ON label = attack
GROUP BY attack, category
