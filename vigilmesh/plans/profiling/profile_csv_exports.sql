WITH parsed AS (
    SELECT
        *, ${as_long} AS whole,
        if(regexp_full_match(val, ${decimal_pattern}), TRY_CAST(val AS DOUBLE), NULL) AS x
    FROM (${csv_fields})
)
SELECT
    dataset, column_name,
    CASE
        WHEN count(val) = 0 THEN 'double'
        WHEN count(whole) = count(val) THEN 'long'
        WHEN count(*) FILTER (isfinite(x)) = count(val) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) AS n, count(*) - count(val) AS n_missing, count(DISTINCT val) AS n_distinct,
    if(inferred_type = 'string', NULL, min(x)) AS min_value,
    if(inferred_type = 'string', NULL, max(x)) AS max_value,
    if(inferred_type = 'string', NULL, avg(x)) AS mean
FROM parsed
GROUP BY dataset, column_name
