WITH inputs AS (SELECT *, 3 AS round_no FROM (${prepared_records}))
SELECT record_id, logits, predicted, predicted_label
FROM (${forward_pass})
