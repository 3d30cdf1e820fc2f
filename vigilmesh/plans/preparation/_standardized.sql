SELECT
    unscaled.*,
    list_transform(encoded, lambda x, i: ((x - means[i]) / scales[i])::FLOAT) AS features
FROM unscaled, (
    SELECT list(mean ORDER BY pos) AS means, list(scale ORDER BY pos) AS scales
    FROM (${fit_scaler})
)
