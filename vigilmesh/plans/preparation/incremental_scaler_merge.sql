WITH dated AS (
    SELECT captured_at::DATE AS captured_on, feature, x
    FROM (${feature_values})
    WHERE NOT is_test AND captured_at IS NOT NULL AND pos NOT IN (1, 2, 3)
)
SELECT
    as_of, feature, count(*) AS n, favg(x) AS mean,
    if(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM (SELECT DISTINCT captured_on AS as_of FROM dated)
JOIN dated ON captured_on <= as_of
GROUP BY as_of, feature
