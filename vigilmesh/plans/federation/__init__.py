"""Jobs that aggregate and monitor client messages from active federated training runs."""
