"""Profile any table without prior knowledge of its schema.

The report is a single long-format table, so it can be filtered, charted or compared with an
earlier report:

    section       table, columns, summary, histogram, values or associations
    column_name   the profiled column, and its ``kind``: numeric, categorical or text
    metric        the name of the metric in this row
    other_column  the second column of an association
    place         the histogram bin number, or the rank of a value
    text_value    a reported text value, or the column's data type
    number_value  the metric value, a reported numeric value, or the lower edge of a bin
    n             the row count for that value, bin or association
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.errors import InputError
from vigilmesh.functions.sql import array_of, literal, aliased_columns, quoted
from vigilmesh.operators.associations import (
    pearson_correlations,
    uncertainties,
    variance_ratios,
)
from vigilmesh.operators.columns import numeric_columns, unpivot_text_columns
from vigilmesh.operators.lookups import Lookup
from vigilmesh.operators.profiling import (
    bin_values,
    duplicate_counts,
    extreme_values,
    numeric_value_counts,
    summarize_numeric_columns,
    text_value_counts,
)
from vigilmesh.session import (
    checkpoint,
    create_local_dataframe,
    new_scratch_dir,
    run_concurrently,
)
from vigilmesh.sources.csv_files import read_csv
from vigilmesh.sources.tables import read_as_stored, write_table

# Identifiers and free text are classified as text because two distinct rows rarely share a value.
# Unlike a distinct count, this match rate is stable when a table is sampled or has duplicate rows.
MIN_CATEGORY_MATCH_RATE = 0.005
COLUMN_KINDS = ("numeric", "categorical", "text")

_REPORT_TYPES = {
    "column_name": "string",
    "metric": "string",
    "other_column": "string",
    "place": "int",
    "text_value": "string",
    "number_value": "double",
    "n": "bigint",
}


class ColumnStats(NamedTuple):
    name: str
    data_type: str
    n_present: int = 0
    n_missing: int = 0
    n_distinct: int = 0
    is_flag: bool = False


def automatic_profile_report(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    table: str = "net_sessions",
    categories: tuple[str, ...] = (),
    texts: tuple[str, ...] = (),
) -> DataFrame:
    """Write a profile report with a table's summary statistics, distributions and associations.

    ``categories`` and ``texts`` override the inferred kind of the columns they list.
    """
    output = output or new_scratch_dir(spark, "profile")
    kinds = dict.fromkeys(categories, "categorical") | dict.fromkeys(texts, "text")
    report = build_profile_report(read_as_stored(spark, tables, table), kinds)
    return write_table(report, f"{output}/report")


def csv_profile_report(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Infer the schema of CSV files that share a header, then write their profile report."""
    typed_df = write_table(read_csv(spark, exports), f"{output}/typed_rows")
    return write_table(build_profile_report(typed_df), f"{output}/report")


def build_profile_report(
    df: DataFrame, kinds: Mapping[str, str] | None = None
) -> DataFrame:
    """Profile each column according to its kind, inferring any kind not given in ``kinds``.

    Numeric columns always get summary statistics, a histogram and correlations. Those containing
    only 0 and 1 are also treated as categorical. All single-column metrics are derived from one set
    of value counts, so only kind inference, duplicate counts and associations rescan the table.
    """
    spark = df.sparkSession
    numeric_cols = numeric_columns(df)
    overrides = dict(kinds or {})
    for column, kind in overrides.items():
        if kind not in COLUMN_KINDS or column not in (
            numeric_cols if kind == "numeric" else df.columns
        ):
            raise InputError(
                f"there is no column {column} that could be of the kind {kind}"
            )
    non_numeric_cols = [column for column in df.columns if column not in numeric_cols]
    text_counts, numeric_counts, free_text_cols = run_concurrently(
        spark,
        lambda: checkpoint(text_value_counts(df, non_numeric_cols)),
        lambda: checkpoint(numeric_value_counts(df, numeric_cols)),
        lambda: _detect_free_text_columns(df, non_numeric_cols),
    )
    stats = _collect_column_stats(df, text_counts, numeric_counts)
    kinds = dict.fromkeys(df.columns, "categorical")
    kinds |= {
        c.name: "numeric" for c in stats if c.name in numeric_cols and not c.is_flag
    }
    kinds |= dict.fromkeys(free_text_cols, "text") | overrides
    quantitative_cols = [
        column for column in numeric_cols if kinds[column] == "numeric"
    ]
    # Skip constant and all-null columns, which carry no information about other columns.
    categorical_cols = [
        c.name for c in stats if kinds[c.name] == "categorical" and c.n_distinct > 1
    ]

    sections = [
        partial(_table_section, df),
        partial(_columns_section, spark, stats),
        partial(_values_section, text_counts, numeric_counts),
    ]
    if any(column.n_present for column in stats if column.name in numeric_cols):
        sections += [
            partial(_summary_section, numeric_counts),
            partial(_histogram_section, numeric_counts),
        ]
    if sum(column.n_present > 0 for column in stats if column.name in numeric_cols) > 1:
        sections.append(
            lambda: _associations_section(
                "pearson", pearson_correlations(df, numeric_cols)
            )
        )
    if len(categorical_cols) > 1:
        pairs = list(permutations(categorical_cols, 2))
        sections.append(
            lambda: _associations_section("uncertainty", uncertainties(df, pairs))
        )
    if quantitative_cols and categorical_cols:
        compute_ratios = partial(
            variance_ratios, df, categorical_cols, quantitative_cols
        )
        sections.append(
            lambda: _associations_section("correlation_ratio", compute_ratios())
        )

    report_df = reduce(DataFrame.union, run_concurrently(spark, *sections))
    with_kind_df = Lookup(kinds, "string").apply(report_df, "column_name", "kind")
    return with_kind_df.selectExpr(
        "section", "column_name", "kind", "* EXCEPT (section, column_name, kind)"
    )


def _detect_free_text_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns in which two distinct rows rarely have the same value."""
    hash_args = ", ".join(f"string({quoted(column)})" for column in df.columns)
    hashed_df = df.selectExpr("*", f"xxhash64({hash_args}) AS _content")
    values_df = (
        unpivot_text_columns(hashed_df, columns, ["_content"]).dropna().distinct()
    )
    n_pairs = "double(sum(count)) * (sum(count) - 1)"
    rate_agg = aliased_columns(
        agreement=f"try_divide(sum(double(count) * (count - 1)), {n_pairs})"
    )
    match_rates = (
        values_df.groupBy("column_name", "val")
        .count()
        .groupBy("column_name")
        .agg(*rate_agg)
    )
    return [
        row[0]
        for row in match_rates.where(f"agreement < {MIN_CATEGORY_MATCH_RATE}").collect()
    ]


def _collect_column_stats(
    df: DataFrame, texts: DataFrame, numbers: DataFrame
) -> list[ColumnStats]:
    values_df = texts.selectExpr(
        "column_name", "val IS NOT NULL AS present", "n", "FALSE AS is_bit"
    )
    values_df = values_df.union(
        numbers.selectExpr("column_name", "value IS NOT NULL", "n", "value IN (0, 1)")
    )
    aggs = aliased_columns(
        n_present="sum(IF(present, n, 0))",
        n_missing="sum(IF(present, 0, n))",
        n_distinct="count_if(present)",
        is_flag="coalesce(every(is_bit), FALSE)",
    )
    counts = {
        row[0]: row[1:] for row in values_df.groupBy("column_name").agg(*aggs).collect()
    }
    return [
        ColumnStats(name, dtype, *counts.get(name, ())) for name, dtype in df.dtypes
    ]


def _table_section(df: DataFrame) -> DataFrame:
    metrics_df = duplicate_counts(df).selectExpr("NULL AS column_name", "*")
    return _to_report_section("table", _unpivot_metrics(metrics_df))


def _columns_section(spark: SparkSession, facts: Sequence[ColumnStats]) -> DataFrame:
    rows = [
        (column.name, metric, column.data_type, getattr(column, metric))
        for column in facts
        for metric in ("n_present", "n_missing", "n_distinct")
    ]
    schema = "column_name string, metric string, text_value string, number_value bigint"
    return _to_report_section("columns", create_local_dataframe(spark, rows, schema))


def _values_section(texts: DataFrame, numbers: DataFrame) -> DataFrame:
    return _to_report_section(
        "values", extreme_values(texts, numbers).withColumnRenamed("ranking", "metric")
    )


def _summary_section(numbers: DataFrame) -> DataFrame:
    return _to_report_section(
        "summary", _unpivot_metrics(summarize_numeric_columns(numbers))
    )


def _histogram_section(numbers: DataFrame) -> DataFrame:
    bins_df = bin_values(numbers).selectExpr(
        "column_name",
        "'bin' AS metric",
        "bin_no + 1 AS place",
        "lower_edge AS number_value",
        "n",
    )
    return _to_report_section("histogram", bins_df)


def _associations_section(metric: str, pairs_df: DataFrame) -> DataFrame:
    renamed_df = pairs_df.toDF("column_name", "other_column", "n", "number_value")
    return _to_report_section(
        "associations", renamed_df.selectExpr("*", f"{literal(metric)} AS metric")
    )


def _unpivot_metrics(wide_df: DataFrame) -> DataFrame:
    metric_structs = array_of(
        f"struct({literal(name)} AS metric, double({name}) AS number_value)"
        for name in wide_df.columns
        if name != "column_name"
    )
    return wide_df.selectExpr("column_name", f"inline({metric_structs})")


def _to_report_section(name: str, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the report schema, filling missing columns with nulls."""
    return df.selectExpr(
        f"{literal(name)} AS section",
        *(
            f"CAST({column if column in df.columns else 'NULL'} AS {dtype}) AS {column}"
            for column, dtype in _REPORT_TYPES.items()
        ),
    )
