WITH cells AS (${feature_values}),
trained AS (
    SELECT
        feature, favg(x) AS mean, min(x) AS lo, max(x) AS hi,
        if(lo = hi, 1, stddev_pop(x)) AS scale
    FROM cells
    WHERE NOT is_test
    GROUP BY feature
)
SELECT
    feature, count(*) AS n_test,
    favg((x - mean) / scale) AS test_mean,
    stddev_pop((x - mean) / scale) AS test_deviation,
    count(*) FILTER (x < lo) AS n_below,
    count(*) FILTER (x > hi) AS n_above
FROM cells
JOIN trained USING (feature)
WHERE is_test
GROUP BY feature
