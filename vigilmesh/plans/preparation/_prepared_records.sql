WITH unscaled AS (${encoded_records})
${standardized}
