WITH numbers AS (${connection_numbers}),
positions AS (SELECT unnest([0] || range(4, 41)) AS pos),
measured AS (
    SELECT
        a.pos AS pos_a, b.pos AS pos_b, count(*) AS n,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS r
    FROM numbers AS a JOIN numbers AS b USING (record_id)
    WHERE a.pos < b.pos
    GROUP BY a.pos, b.pos
)
SELECT 'f' || a.pos AS feature_a, 'f' || b.pos AS feature_b, coalesce(n, 0) AS n, r
FROM positions AS a
JOIN positions AS b ON a.pos < b.pos
LEFT JOIN measured ON pos_a = a.pos AND pos_b = b.pos
