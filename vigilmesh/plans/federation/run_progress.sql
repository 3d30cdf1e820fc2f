SELECT
    run_id, len(history) AS n_rounds, history[1] AS first_accuracy, history[-1] AS last_accuracy,
    list_max(history) AS best_accuracy,
    rounds[list_position([list_max(history) - x <= 1e-12 FOR x IN history], TRUE)] AS best_round,
    len([i FOR i IN range(1, len(history)) IF history[i] - history[i + 1] > 1e-12]) AS n_setbacks
FROM (${write_accuracy_histories})
WHERE len(history) > 0
