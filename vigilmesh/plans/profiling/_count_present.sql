count(
    CASE WHEN typeof(COLUMNS(*)) != 'DOUBLE' OR NOT isnan(TRY_CAST(COLUMNS(*) AS DOUBLE))
        THEN COLUMNS(*) END
)
