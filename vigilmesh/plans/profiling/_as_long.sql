if(regexp_full_match(val, '[+-]?[0-9]+'), TRY_CAST(val AS BIGINT), NULL)
