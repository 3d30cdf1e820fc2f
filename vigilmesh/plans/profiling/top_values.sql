WITH numbers AS (
    SELECT column_name, x, count(*) AS n FROM (${session_numbers}) WHERE x IS NOT NULL GROUP BY ALL
),
texts AS (
    SELECT name AS column_name, value, count(*) AS n
    FROM (UNPIVOT net_sessions ON session_key, transport, cipher, agent, remark)
    GROUP BY ALL
),
ranked (column_name, ranking, place, text_value, number_value, n) AS (
    SELECT
        column_name, 'frequent', rank() OVER (PARTITION BY column_name ORDER BY n DESC, value),
        value, NULL, n
    FROM texts
    UNION ALL
    SELECT
        column_name, 'frequent', rank() OVER (PARTITION BY column_name ORDER BY n DESC, x),
        NULL, x, n
    FROM numbers
    UNION ALL
    SELECT column_name, 'smallest', rank() OVER (PARTITION BY column_name ORDER BY x), NULL, x, n
    FROM numbers
    UNION ALL
    SELECT
        column_name, 'largest', rank() OVER (PARTITION BY column_name ORDER BY x DESC), NULL, x,
        n
    FROM numbers
)
SELECT * REPLACE (place::INT AS place) FROM ranked WHERE place <= 10
