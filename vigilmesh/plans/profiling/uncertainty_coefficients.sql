WITH names AS (
    SELECT unnest(['transport', 'cipher', 'agent', 'flagged']) AS name, unnest(range(1, 5)) AS i
),
pairs AS (
    SELECT [a.i, b.i] AS pair, a.name AS column_x, b.name AS column_y
    FROM names AS a JOIN names AS b ON a.i != b.i
),
category_pairs AS (
    SELECT pair, cells[pair[1]] AS x, cells[pair[2]] AS y
    FROM pairs, (SELECT [transport, cipher, agent, flagged::VARCHAR] AS cells FROM net_sessions)
)
SELECT column_x, column_y, coalesce(n, 0) AS n, coefficient
FROM pairs
LEFT JOIN (${uncertainty}) USING (pair)
