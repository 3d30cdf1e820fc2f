from collections import Counter

import numpy as np
import pytest

from tests.compare import EXPECTED_SQL, assert_rows_equal, to_sorted_rows, run_sql
from tests.work import measured
from vigilmesh.domain import NUMERIC_FEATURES
from vigilmesh.operators.associations import pearson_correlations, variance_ratios
from vigilmesh.operators.profiling import (
    duplicate_counts,
    numeric_value_counts,
    summarize_numeric_columns,
)
from vigilmesh.operators.sketches import approx_frequent_values
from vigilmesh.plans.logins.log import approx_frequent_logins
from vigilmesh.plans.profiling.jobs import (
    approx_distinct_counts,
    approx_feature_quantiles,
    load_session_csv,
)
from vigilmesh.plans.profiling.report import (
    automatic_profile_report,
    build_profile_report,
)


@pytest.fixture(params=["tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_duplicate_counts_shuffles_few_bytes_per_wide_row(spark):
    columns = (f"xxhash64(id % 19000, {n}) AS c{n}" for n in range(20))
    df = spark.range(20_000).selectExpr(*columns)
    with measured(spark) as metrics:
        assert_rows_equal(duplicate_counts(df), [(20_000, 19_000, 1000, 2)])
    assert metrics["shuffled_bytes"] < 30 * 20_000


@pytest.mark.parametrize(
    "values",
    [
        # The last two strings are synthetic, invalid UTF-8 values.
        "NULL, '', ',', 'a', 'A', 'a,', ',a', '0:', '1:a,', 'null', string(X'FE'), string(X'FF')",
        "NULL, 0D, -0D, double('NaN'), -double('NaN'), double('inf'), 0.3D, 0.1D + 0.2D",
        "NULL, 0F, -0F, float('NaN'), 1F, 1.0000001F",
        "NULL, 1L, 11L, 111L, 9223372036854775806L, 9223372036854775807L",
        "NULL, 0.00BD, 0.01BD, 1.10BD, 1.1BD",
        "NULL, true, false, true",
        "NULL, 'a' COLLATE UTF8_LCASE, 'A' COLLATE UTF8_LCASE",
        "NULL, array(), array(NULL), array('null'), array('a, b'), array('a', 'b')",
        "NULL, timestamp_micros(1), timestamp_micros(2)",
    ],
)
def test_duplicate_counts_matches_group_by_semantics(spark, values):
    explode_expr = f"explode(array({values}))"
    df = (
        spark.range(3)
        .selectExpr("id % 2 AS id", f"{explode_expr} AS `a.b`")
        .selectExpr("*", explode_expr)
    )
    sizes = [row["count"] for row in df.groupBy("id", "`a.b`", "col").count().collect()]
    expected = (sum(sizes), len(sizes), sum(sizes) - len(sizes), max(sizes))
    assert_rows_equal(duplicate_counts(df), [expected])
    assert_rows_equal(duplicate_counts(df.limit(0)), [(0, 0, 0, 0)])


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    estimates = approx_distinct_counts(spark, folder).collect()
    assert len(estimates) == 7 + 13
    for table, column, n, estimate in estimates:
        non_null = (
            run_sql(f"SELECT {column} FROM {table}", folder)[0].drop_null().to_pylist()
        )
        values = [value for value in non_null if value == value]
        assert n == len(values) and (estimate == 0) == (n == 0)
        assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    records = run_sql("SELECT * FROM connections", folder).to_pandas()
    estimates = approx_feature_quantiles(spark, folder).collect()
    assert len(estimates) == 2 * len(NUMERIC_FEATURES) * 5
    for is_test, feature, pct, n, estimate in estimates:
        values = records[feature][records.is_test == is_test].to_numpy(float)
        values = values[np.isfinite(values)]
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (pct / 100 + 0.002) * n + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.002) * n - 1


def test_approx_frequent_logins_finds_all_heavy_hitters(spark, folder):
    estimates = approx_frequent_logins(spark, folder).collect()
    for column in ("username", "ip_address"):
        counts = Counter(
            run_sql("SELECT * FROM auth_logs", folder)[column].drop_null().to_pylist()
        )
        column_rows, total = [
            row for row in estimates if row.column_name == column
        ], counts.total()
        assert {row.val for row in column_rows} >= {
            val for val, n in counts.items() if 100 * n >= total
        }
        for row in column_rows:
            assert row.n_values == total and counts[row.val] >= 0.005 * total
            assert 0 <= counts[row.val] - row.count_estimate <= 0.001 * total


def test_approx_frequent_values_finds_value_rare_in_most_batches(spark):
    value_expr = (
        "IF(id < 910 OR (id >= 10000 AND id % 1000 = 0), 'bursty', string(id)) AS value"
    )
    df = spark.range(100_000, numPartitions=1).selectExpr(value_expr)
    assert_rows_equal(
        approx_frequent_values(df, ["value"]), [("value", "bursty", 910, 100_000)]
    )


def test_statistics_are_numerically_stable_under_large_offset(spark):
    def compute_statistics(offset: int) -> list[tuple]:
        df = spark.range(3000, numPartitions=4).selectExpr(
            f"{offset} + id % 5 + id * id % 7 AS x", "IF(id % 9 = 0, NULL, id % 5) AS y"
        )
        summary = summarize_numeric_columns(numeric_value_counts(df, ["x"]))
        moments = summary.select("variance", "skewness", "kurtosis").first()
        r = pearson_correlations(df, ["x", "y"]).first().r
        return [*moments, r, variance_ratios(df, ["y"], ["x"]).first().eta]

    assert compute_statistics(10**12) == pytest.approx(compute_statistics(0), abs=1e-10)


def test_correlation_is_null_when_column_is_constant_over_non_null_pairs(cramped):
    df = cramped.range(500, numPartitions=3).selectExpr(
        "IF(id % 4 = 0, id * 1e9, 0.1D) AS x", "IF(id % 4 = 0, NULL, id) AS y"
    )
    assert_rows_equal(pearson_correlations(df, ["x", "y"]), [("x", "y", 375, None)])


def test_report_infers_column_kinds_and_matches_standalone_metrics(spark, small_tables):
    report = automatic_profile_report(spark, small_tables).toPandas()
    kinds = dict(zip(report.column_name, report.kind))
    assert kinds["session_key"] == "text" and kinds["duration_s"] == "numeric"
    assert kinds["transport"] == kinds["flagged"] == "categorical"

    def get_metric(column, metric, other=None):
        rows = report[(report.column_name == column) & (report.metric == metric)]
        return (
            rows if other is None else rows[rows.other_column == other]
        ).number_value.item()

    def query_expected(job, column, condition):
        query = f"SELECT {column} FROM ({EXPECTED_SQL[job]}) WHERE {condition}"
        return pytest.approx(run_sql(query, small_tables)[0][0].as_py())

    for metric in ("p50", "skewness", "n_zero"):
        expected = query_expected(
            "numeric_profile", metric, "column_name = 'duration_s'"
        )
        assert get_metric("duration_s", metric) == expected
    assert get_metric("cipher", "uncertainty", "flagged") == query_expected(
        "uncertainty_coefficients",
        "coefficient",
        "(column_x, column_y) = ('cipher', 'flagged')",
    )
    assert get_metric("cipher", "correlation_ratio", "reputation") == query_expected(
        "correlation_ratios",
        "eta",
        "(category_column, number_column) = ('cipher', 'reputation')",
    )
    bins = report.query("section == 'histogram' and column_name == 'duration_s'")
    assert bins.n.sum() == get_metric("duration_s", "n")


def test_report_kinds_ignore_duplicates_and_all_numeric_columns_are_summarized(
    spark, small_tables
):
    sessions = spark.read.parquet(f"{small_tables}/net_sessions.parquet")
    tripled = sessions.union(sessions).union(sessions)
    report = build_profile_report(
        tripled, {"login_tries": "categorical", "cipher": "text"}
    ).toPandas()
    kinds = report.groupby("kind").column_name.agg(set)
    assert kinds["text"] == {"session_key", "remark", "cipher"}
    assert kinds["categorical"] == {"transport", "agent", "flagged", "login_tries"}
    assert report.query("section == 'summary'").column_name.nunique() == 8
    assert not kinds["text"] & set(
        report.query("section == 'associations'").column_name
    )


@pytest.mark.parametrize("rows", [0, 40])
def test_report_handles_arbitrary_column_names_and_types(spark, rows):
    df = spark.range(rows).selectExpr(
        "id / 3 AS `a.b`",
        "id % 2 = 0 AS `n`",
        "date_add('2026-01-01', int(id)) AS `the ``day```",
    )
    kinds = (
        build_profile_report(df)
        .where("metric = 'n_present'")
        .select("column_name", "kind")
    )
    expected = (
        ["numeric", "categorical", "text"]
        if rows
        else ["numeric", *["categorical"] * 2]
    )
    assert_rows_equal(kinds, zip(df.columns, expected))


def test_load_session_csv_infers_schema(spark, awkward_tables):
    sessions = load_session_csv(spark, awkward_tables)
    assert dict(sessions.dtypes) == {
        **dict.fromkeys(["file_id", "line_no", "line_no_", "whole_"], "bigint"),
        **dict.fromkeys(["blank", "huge", "real"], "double"),
        **dict.fromkeys(["_", "NA", "Whole", "beyond"], "string"),
    }
    assert to_sorted_rows(
        sessions.select("file_id", "line_no", "whole_", "real", "beyond")
    ) == [
        (5, 2, 1, 1.5, "1"),
        (5, 3, -2, 20.0, "2"),
        (6, 2, None, None, "1e999"),
        (6, 3, 3, None, ".5"),
    ]
