SELECT
    pair, count(*) AS n,
    if(
        count(DISTINCT x) = 1, 1,
        1 - fsum(ln(with_y / with_both)) / fsum(ln(all_rows / with_x))
    ) AS coefficient
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY pair) AS all_rows,
        count(*) OVER (PARTITION BY pair, x) AS with_x,
        count(*) OVER (PARTITION BY pair, y) AS with_y,
        count(*) OVER (PARTITION BY pair, x, y) AS with_both
    FROM category_pairs
    WHERE x IS NOT NULL AND y IS NOT NULL
)
GROUP BY pair
