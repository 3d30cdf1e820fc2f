SELECT record_id, pos, 'f' || pos AS feature, x
FROM (
    SELECT
        record_id, unnest([0] || range(4, 41)) AS pos,
        unnest(list_value(*${numeric_features})::DOUBLE[]) AS x
    FROM connections
)
WHERE isfinite(x)
