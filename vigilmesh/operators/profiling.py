"""Exact summary statistics and value distributions for DataFrame columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import DataType, NumericType, StringType, TimestampNTZType

from vigilmesh.functions.sql import array_of, aliased_columns, quoted
from vigilmesh.operators.columns import (
    is_present,
    column_name_at,
    unpivot_numeric_columns,
    unpivot_text_columns,
    pad_missing_columns,
)
from vigilmesh.operators.ordering import with_position, with_running_totals

PERCENTILES = (5, 25, 50, 75, 95)


def preview(df: DataFrame, row_id: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by id. Each task keeps its top ``n``, avoiding a global sort."""
    return df.orderBy(quoted(row_id)).limit(n)


def non_null_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows (``n_rows``) and each column's non-missing values (``present``) per group."""
    present_counts = array_of(
        f"count_if({is_present(df, column)})" for column in df.columns
    )
    return df.groupBy(*by).agg(
        *aliased_columns(n_rows="count(*)", present=present_counts)
    )


def column_info(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return each column's position, data type and missing count, along with the table's shape.

    Pass the output of ``non_null_counts``, with any grouping, as ``counts`` to avoid a table scan.
    """
    present_counts = array_of(
        f"coalesce(sum(present[{pos}]), 0)" for pos in range(len(df.columns))
    )
    type_names = [_type_name(field.dataType) for field in df.schema]
    return (
        (non_null_counts(df) if counts is None else counts)
        .selectExpr(
            "coalesce(sum(n_rows), 0) AS n_rows", f"{present_counts} AS present"
        )
        .selectExpr("n_rows", "posexplode(present) AS (pos, n_present)")
        .selectExpr(
            f"{column_name_at(df.columns)} AS column_name",
            "pos",
            f"{column_name_at(type_names)} AS data_type",
            "n_rows",
            f"{len(type_names)} AS n_columns",
            "n_rows - n_present AS n_missing",
            "n_present",
        )
    )


def duplicate_counts(df: DataFrame) -> DataFrame:
    """Return one row with the total, distinct and duplicate row counts and the largest group size.

    Rows are compared by a SHA-256 hash truncated to 128 bits, so row width does not increase the
    shuffle size. The collision probability across a trillion distinct rows is about 1e-15.
    """
    fingerprint_counts = df.groupBy(*map(F.expr, _row_fingerprint_keys(df))).agg(
        *aliased_columns(_copies="count(*)")
    )
    return fingerprint_counts.selectExpr(
        "coalesce(sum(_copies), 0) AS n_rows",
        "count(*) AS n_distinct",
        "coalesce(sum(_copies - 1), 0) AS n_duplicates",
        "coalesce(max(_copies), 0) AS largest_group",
    )


def distinct_values_by_first_seen(
    df: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Return each column's distinct values, including null, ranked by first occurrence."""
    first_occurrences = (
        unpivot_text_columns(df, columns, keep=[quoted(row_id)])
        .groupBy("column_name", "val")
        .agg(*aliased_columns(first_row=f"min({quoted(row_id)})"))
    )
    return with_position(first_occurrences, ["first_row"], ["column_name"]).selectExpr(
        "column_name", "position + 1 AS place", "val", "first_row"
    )


def text_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n``) per ``column_name`` and string ``val``, including null."""
    return (
        unpivot_text_columns(df, columns)
        .groupBy("column_name", "val")
        .agg(*aliased_columns(n="count(*)"))
    )


def numeric_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n``) per ``column_name`` and ``value``, treating non-finite values as null."""
    unpivoted = unpivot_numeric_columns(df, columns).selectExpr("*", "TRUE AS is_row")
    grouped = pad_missing_columns(unpivoted, len(columns)).groupBy("pos", "value")
    return grouped.agg(*aliased_columns(n="count(is_row)")).selectExpr(
        f"{column_name_at(columns)} AS column_name", "value", "n"
    )


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-null value's count ``n``, ``share`` and rank by descending frequency."""
    counts = text_value_counts(df, columns).where("val IS NOT NULL")
    sum_exprs = {"places": "1L", "uses": "n"}
    return with_running_totals(
        counts, sum_exprs, ["-n", "val"], ["column_name"]
    ).selectExpr(
        "column_name",
        "val",
        "n",
        "n / uses_total AS share",
        "places_before + 1 AS place",
    )


def extreme_values(
    text_counts: DataFrame, numeric_counts: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent, smallest and largest values per column.

    Takes the output of ``text_value_counts`` and ``numeric_value_counts``. Text columns are ranked
    by frequency only.
    """
    text_rankings = text_counts.where("val IS NOT NULL").selectExpr(
        "column_name", "'frequent' AS ranking", "val AS text_value", "n"
    )
    numeric_rankings = numeric_counts.where("value IS NOT NULL").selectExpr(
        "column_name",
        "explode(array('frequent', 'smallest', 'largest')) AS ranking",
        "value AS number_value",
        "n",
    )
    order_by = (
        "IF(ranking = 'frequent', n, 0) DESC, "
        "IF(ranking = 'largest', -number_value, number_value), text_value"
    )
    rank_expr = f"row_number() OVER (PARTITION BY column_name, ranking ORDER BY {order_by}) AS place"
    # Spark pushes the limit below the shuffle, so no single task receives all of a column's values.
    return (
        text_rankings.unionByName(numeric_rankings, allowMissingColumns=True)
        .selectExpr(
            "column_name", "ranking", rank_expr, "text_value", "number_value", "n"
        )
        .where(f"place <= {k}")
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute equal-width histograms of finite values in two scans, shuffling only aggregates."""
    binned = bin_values(
        unpivot_numeric_columns(df, columns).selectExpr("*", "1L AS n"), "pos", bins
    )
    return binned.selectExpr(
        f"{column_name_at(columns)} AS column_name", "* EXCEPT (pos)"
    )


def bin_values(
    value_counts: DataFrame, column: str = "column_name", bins: int = 10
) -> DataFrame:
    """Bin each column's ``value`` rows, weighted by count ``n``. A constant column gets one bin."""
    finite_values = value_counts.where("value IS NOT NULL")
    bounds_per_column = finite_values.groupBy(column).agg(
        *aliased_columns(lo="min(value)", hi="max(value)")
    )
    bin_expr = (
        f"IF(lo = hi, 0, least({bins - 1}, floor(((value - lo) * {bins}) / (hi - lo))))"
    )
    bounds_aggs = aliased_columns(lo="min(lo)", hi="max(hi)")
    return (
        finite_values.join(broadcast(bounds_per_column), column)
        .groupBy(column, *aliased_columns(bin_no=bin_expr))
        .agg(*bounds_aggs, *aliased_columns(n="sum(n)"))
        .groupBy(column)
        .agg(
            *bounds_aggs,
            *aliased_columns(
                filled="map_from_entries(collect_list(struct(bin_no, n)))"
            ),
        )
        .selectExpr("*", f"explode(sequence(0, IF(lo = hi, 0, {bins - 1}))) AS bin_no")
        .selectExpr(
            column,
            "bin_no",
            f"lo + bin_no * (hi - lo) / {bins} AS lower_edge",
            f"lo + (bin_no + 1) * (hi - lo) / {bins} AS upper_edge",
            "coalesce(try_element_at(filled, bin_no), 0) AS n",
        )
    )


def summarize_numeric_columns(numeric_counts: DataFrame) -> DataFrame:
    """Compute each column's counts, range, exact quantiles, variance, skewness and kurtosis.

    Takes the output of ``numeric_value_counts``. Quantiles come from cumulative counts over the
    sorted values, because Spark's ``percentile`` would collect an entire column in one task.
    """
    counts = numeric_counts.withColumnRenamed("n", "uses")
    sum_exprs = {
        "finite": "IF(value IS NULL, 0, uses)",
        "amount": "coalesce(value * uses, 0)",
    }
    cumulative = with_running_totals(counts, sum_exprs, ["value"], ["column_name"])

    # Compute moments about an initial estimate of the mean, then correct for its small error, e1.
    moments = {
        f"e{k}": f"sum(uses * pow(gap, {k}) / finite_total)" for k in range(1, 5)
    }
    quantiles = {f"p{pct:02d}": _interpolated_quantile(pct) for pct in PERCENTILES}
    summary = (
        cumulative.selectExpr(
            "*", "value - try_divide(amount_total, finite_total) AS gap"
        )
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                n="max(finite_total)",
                n_missing="sum(IF(value IS NULL, uses, 0))",
                n_distinct="count(value)",
                n_zero="sum(IF(value = 0, uses, 0))",
                min_value="min(value)",
                max_value="max(value)",
                total="sum(value * uses)",
                **quantiles,
                **moments,
            )
        )
        .selectExpr(
            "*",
            "double(n) AS size",
            "IF(min_value = max_value, 0, e2 - e1 * e1) AS m2",
            "e3 - 3 * e1 * e2 + 2 * pow(e1, 3) AS m3",
            "e4 - 4 * e1 * e3 + 6 * e1 * e1 * e2 - 3 * pow(e1, 4) AS m4",
        )
    )
    variance = "IF(n < 2, NULL, m2 * size / (size - 1))"
    skewness = "m3 / pow(m2, 1.5) * sqrt(size * (size - 1)) / (size - 2)"
    kurtosis = (
        "((size + 1) * (m4 / m2 / m2 - 3) + 6) * (size - 1) / ((size - 2) * (size - 3))"
    )
    return summary.selectExpr(
        "column_name",
        "n",
        "n_missing",
        "n_distinct",
        "n_zero",
        "min_value",
        "max_value",
        "max_value - min_value AS value_range",
        "total",
        "try_divide(total, n) AS mean",
        *quantiles,
        "p75 - p25 AS iqr",
        f"{variance} AS variance",
        f"sqrt({variance}) AS deviation",
        f"CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0 ELSE {skewness} END AS skewness",
        f"CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0 ELSE {kurtosis} END AS kurtosis",
    )


def _row_fingerprint_keys(df: DataFrame) -> list[str]:
    """Build SQL grouping keys: one hash of the string and numeric columns, plus the rest as is."""
    serialized_columns, unhashed_columns = [], []
    for field in df.schema:
        name = quoted(field.name)
        data_type = field.dataType
        if data_type == StringType():
            # The length prefix distinguishes empty strings from null, and commas from delimiters.
            serialized_columns.append(f"concat(octet_length({name}), ':', {name})")
        elif isinstance(data_type, NumericType):
            # Normalise -0 to 0 so that equal values get the same hash.
            serialized_columns.append(f"IF({name} = 0, '0', string({name}))")
        else:
            unhashed_columns.append(name)
    if not serialized_columns:
        return unhashed_columns
    hash_inputs = ", ".join(f"coalesce({expr}, '')" for expr in serialized_columns)
    return [
        f"unhex(substring(sha2(concat_ws(',', {hash_inputs}), 256), 1, 32))",
        *unhashed_columns,
    ]


def _interpolated_quantile(pct: int) -> str:
    """Build a SQL aggregate that interpolates the value at rank ``pct / 100 * (n - 1)``."""
    scaled_rank = f"{pct} * (finite_total - 1)"
    lower = f"max(IF(finite_before <= {scaled_rank} DIV 100, value, NULL))"
    upper = f"max(IF(finite_before <= {scaled_rank} DIV 100 + 1, value, NULL))"
    return f"{lower} + ({upper} - {lower}) * (max({scaled_rank} % 100) / 100)"


def _type_name(data_type: DataType) -> str:
    return (
        "timestamp" if isinstance(data_type, TimestampNTZType) else data_type.typeName()
    )
