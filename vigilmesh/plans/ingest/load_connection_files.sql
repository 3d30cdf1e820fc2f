WITH checked AS (${checked_lines}),
sound AS (
    SELECT *, [TRY_CAST(field AS DOUBLE) FOR field IN fields] AS x
    FROM checked
    WHERE has_content
      AND file_id NOT IN (
          SELECT file_id FROM checked WHERE wrong_width OR bad_features OR bad_label
      )
)
SELECT
    file_id, line_no, is_test, x[1] AS f0, fields[2] AS f1, fields[3] AS f2, fields[4] AS f3,
    x[5] AS f4, x[6] AS f5, x[7] AS f6, x[8] AS f7, x[9] AS f8, x[10] AS f9, x[11] AS f10,
    x[12] AS f11, x[13] AS f12, x[14] AS f13, x[15] AS f14, x[16] AS f15, x[17] AS f16,
    x[18] AS f17, x[19] AS f18, x[20] AS f19, x[21] AS f20, x[22] AS f21, x[23] AS f22,
    x[24] AS f23, x[25] AS f24, x[26] AS f25, x[27] AS f26, x[28] AS f27, x[29] AS f28,
    x[30] AS f29, x[31] AS f30, x[32] AS f31, x[33] AS f32, x[34] AS f33, x[35] AS f34,
    x[36] AS f35, x[37] AS f36, x[38] AS f37, x[39] AS f38, x[40] AS f39, x[41] AS f40,
    fields[42] AS label, category
FROM sound
