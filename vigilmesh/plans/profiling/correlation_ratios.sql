WITH mixed_pairs AS (
    SELECT
        [unnest(['transport', 'cipher', 'agent']), column_name] AS pair, x,
        unnest([transport, cipher, agent]) AS y
    FROM (${session_numbers})
)
SELECT category_column, number_column, coalesce(n, 0) AS n, eta
FROM (
    SELECT unnest(['transport', 'cipher', 'agent']) AS category_column, column_name AS number_column
    FROM information_schema.columns
    WHERE table_name = 'net_sessions' AND data_type != 'VARCHAR'
)
LEFT JOIN (${correlation_ratio}) ON pair = [category_column, number_column]
