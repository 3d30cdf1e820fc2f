SELECT connections.*, category, list_position(${classes}, category)::BIGINT - 1 AS class_code
FROM connections
JOIN attack_taxonomy ON label = attack
WHERE f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL
  AND isfinite(${numeric_features}::DOUBLE)
