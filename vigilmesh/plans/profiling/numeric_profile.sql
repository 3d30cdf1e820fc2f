SELECT
    column_name, count(x) AS n, count(*) - n AS n_missing, count(DISTINCT x) AS n_distinct,
    count(*) FILTER (x = 0) AS n_zero,
    min(x) AS min_value, max(x) AS max_value, max(x) - min(x) AS value_range,
    fsum(x) AS total, favg(x) AS mean,
    quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, p75 - p25 AS iqr,
    var_samp(centred) AS variance, stddev_samp(centred) AS deviation,
    CASE WHEN n < 3 THEN NULL WHEN n_distinct = 1 THEN 0 ELSE skewness(centred) END AS skewness,
    CASE WHEN n < 4 THEN NULL WHEN n_distinct = 1 THEN 0 ELSE kurtosis(centred) END AS kurtosis
FROM (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS centred FROM (${session_numbers}))
GROUP BY column_name
