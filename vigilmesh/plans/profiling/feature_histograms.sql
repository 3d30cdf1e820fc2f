WITH numbers AS (${connection_numbers}),
bounds AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM numbers GROUP BY feature),
counts AS (
    SELECT
        feature, if(lo = hi, 0, least(9, floor(((x - lo) * 10) / (hi - lo)))) AS bin_no,
        count(*) AS n
    FROM numbers JOIN bounds USING (feature)
    GROUP BY ALL
)
SELECT
    feature, bin_no::INT AS bin_no,
    lo + bin_no * (hi - lo) / 10 AS lower_edge, lo + (bin_no + 1) * (hi - lo) / 10 AS upper_edge,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(if(lo = hi, 1, 10))) AS bin_no FROM bounds)
LEFT JOIN counts USING (feature, bin_no)
