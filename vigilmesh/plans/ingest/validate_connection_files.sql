SELECT
    file_id,
    count(*) FILTER (has_content) AS lines,
    count(*) FILTER (wrong_width) AS wrong_width,
    count(*) FILTER (bad_features) AS bad_features,
    count(*) FILTER (bad_label) AS bad_labels,
    coalesce(list_sort(list(DISTINCT fields[42]) FILTER (bad_label)), []) AS unmapped,
    NOT bool_or(wrong_width OR bad_features OR bad_label) AS accepted
FROM (${checked_lines})
GROUP BY file_id
