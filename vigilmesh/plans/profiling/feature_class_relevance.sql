WITH train AS (SELECT * FROM (${feature_values}) WHERE NOT is_test),
category_pairs AS (
    SELECT feature AS pair, category AS x, train.x AS y FROM train WHERE pos IN (1, 2, 3)
),
mixed_pairs AS (SELECT feature AS pair, x, category AS y FROM train WHERE pos NOT IN (1, 2, 3))
SELECT pair AS feature, 'uncertainty' AS measure, coefficient AS score FROM (${uncertainty})
UNION ALL
SELECT pair, 'correlation_ratio', eta FROM (${correlation_ratio})
