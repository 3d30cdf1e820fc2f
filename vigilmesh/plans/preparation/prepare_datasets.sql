SELECT record_id, is_test, class_code, category, features
FROM (${prepared_records})
