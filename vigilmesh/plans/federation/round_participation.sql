WITH messages AS (
    SELECT run_id, round_no, client_id, update_id FROM client_updates
    UNION
    SELECT run_id, round_no, client_id, NULL FROM client_evaluations
),
members AS (
    SELECT
        run_id, round_no, client_id,
        count(update_id) AS n_updates, count(messages.run_id) > n_updates AS evaluated
    FROM (
        SELECT *
        FROM (SELECT DISTINCT run_id, round_no FROM messages)
        JOIN (SELECT DISTINCT run_id, client_id FROM messages) USING (run_id)
    )
    LEFT JOIN messages USING (run_id, round_no, client_id)
    GROUP BY 1, 2, 3
)
SELECT
    run_id, round_no, count(*) AS n_members,
    count(*) FILTER (n_updates > 0) AS n_trained,
    count(*) FILTER (evaluated) AS n_evaluated,
    count(*) FILTER (n_updates > 0 AND evaluated) AS n_both,
    count(*) FILTER (n_updates = 0 AND NOT evaluated) AS n_silent,
    count(*) FILTER (n_updates > 1) AS n_resent
FROM members
GROUP BY run_id, round_no
