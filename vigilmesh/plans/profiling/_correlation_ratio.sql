SELECT
    pair, count(*) AS n,
    if(min(x) = max(x), 0, sqrt(fsum((own_mean - mean) ^ 2) / fsum((x - mean) ^ 2))) AS eta
FROM (
    SELECT
        *, favg(x) OVER (PARTITION BY pair) AS mean,
        favg(x) OVER (PARTITION BY pair, y) AS own_mean
    FROM mixed_pairs
    WHERE x IS NOT NULL AND y IS NOT NULL
)
GROUP BY pair
