SELECT
    feature, pos, count(*) AS n, favg(x) AS mean,
    if(min(x) = max(x), 1, stddev_pop(x)) AS scale,
    min(x) = max(x) AS is_constant
FROM (${feature_values})
WHERE NOT is_test
GROUP BY feature, pos
