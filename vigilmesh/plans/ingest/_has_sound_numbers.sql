list_bool_and([
    regexp_full_match(field, ${decimal_pattern})
        AND coalesce(isfinite(TRY_CAST(field AS DOUBLE)), FALSE)
    FOR field IN fields[1:1] || fields[5:41]
])
