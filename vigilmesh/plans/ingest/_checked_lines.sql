SELECT
    file_id, line_no, is_test, fields, category,
    coalesce(line != '', FALSE) AS has_content,
    has_content AND len(fields) != 43 AS wrong_width,
    has_content AND len(fields) = 43
        AND (list_contains(fields[2:4], '') OR NOT ${has_sound_numbers}) AS bad_features,
    has_content AND len(fields) = 43 AND category IS NULL AS bad_label
FROM (SELECT DISTINCT *, string_split(line, ',') AS fields FROM connection_lines)
LEFT JOIN attack_taxonomy ON attack = fields[42]
