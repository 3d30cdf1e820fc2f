SELECT
    output_id, predicted,
    ${classes}[predicted + 1] AS predicted_label,
    ${classes}[actual + 1] AS actual_label,
    predicted = actual AS correct, loss
FROM (${usable_outputs})
