WITH train AS (SELECT * FROM (${usable_records}) WHERE NOT is_test)
SELECT
    site_id, n, class_counts, n / total AS weight,
    list_sum([abs(class_counts[i] / n - overall[i] / total) FOR i IN range(1, 6)]) / 2 AS distance
FROM
    (SELECT site_id, count(*) AS n, ${class_counts} AS class_counts FROM train GROUP BY site_id),
    (SELECT count(*) AS total, ${class_counts} AS overall FROM train)
