SELECT * EXCLUDE (n_accuracies) FROM (${aggregate_client_evaluations})
