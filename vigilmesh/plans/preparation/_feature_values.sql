SELECT *, 'f' || pos AS feature
FROM (
    SELECT * EXCLUDE (encoded), unnest(range(41))::INT AS pos, unnest(encoded) AS x
    FROM (${encoded_records})
)
