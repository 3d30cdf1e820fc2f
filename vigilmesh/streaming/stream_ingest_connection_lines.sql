SELECT
    file_id, line_no, is_test,
    CASE
        WHEN wrong_width THEN 'width'
        WHEN bad_features THEN 'feature'
        WHEN bad_label THEN 'label'
        ELSE 'loaded'
    END AS status,
    if(status = 'loaded', category, NULL) AS category
FROM (${checked_lines})
WHERE has_content
