SELECT
    run_id, file_name,
    -- DuckDB would also accept NaN, Infinity and trailing commas.
    if(json_valid(body) AND NOT regexp_matches(body, '[^][0-9eE+.,\s-]|,\s*\]'), body, NULL)::JSON
        AS document
FROM result_files
QUALIFY row_number() OVER (
    PARTITION BY run_id, file_name ORDER BY written_at DESC, version_id DESC
) = 1
