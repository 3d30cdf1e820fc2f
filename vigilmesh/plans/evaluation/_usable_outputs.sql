SELECT *, list_position(logits, list_max(logits))::BIGINT - 1 AS predicted, ${loss} AS loss
FROM (
    SELECT *, label AS actual
    FROM eval_outputs
    WHERE label BETWEEN 0 AND 4 AND len(logits) = 5 AND len([z FOR z IN logits IF isfinite(z)]) = 5
)
