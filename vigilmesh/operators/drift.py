"""Measure drift in column distributions between consecutive periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vigilmesh.functions.sql import aliased_columns, quoted
from vigilmesh.operators.columns import (
    column_name_at,
    numeric_columns,
    unpivot_numeric_columns,
    unpivot_text_columns,
)
from vigilmesh.operators.lookups import lookup_join
from vigilmesh.operators.ordering import with_running_totals
from vigilmesh.session import checkpoint

_DRIFT_KEY = ("period", "column_name")


def distribution_drift(df: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """Compare each ``period`` (a SQL expression) with the previous non-empty period.

    ``distance`` is the Kolmogorov-Smirnov statistic for numeric columns and the total variation
    distance otherwise. Both are exact and computed from one aggregation of per-period value counts.
    """
    counts = checkpoint(_value_counts(df, period, columns))
    window = "OVER (PARTITION BY column_name ORDER BY period)"
    count_aggs = aliased_columns(
        n="sum(IF(is_present, uses, 0))", n_missing="sum(IF(is_present, 0, uses))"
    )
    periods = checkpoint(
        counts.groupBy(*_DRIFT_KEY)
        .agg(*count_aggs)
        .selectExpr(
            *_DRIFT_KEY,
            f"lag(period) {window} AS previous_period",
            f"lead(period) {window} AS next_period",
            "n",
            "n_missing",
            f"lag(n) {window} AS n_previous",
        )
    )

    # Add each value's relative frequency to its own period and subtract it from the next.
    signed_frequencies = (
        "stack(2, period, uses / n, next_period, -uses / n) AS (period, change)"
    )
    deltas = (
        lookup_join(counts.where("is_present"), periods, _DRIFT_KEY)
        .selectExpr("column_name", "val", "value", signed_frequencies)
        .where("period IS NOT NULL")
        .groupBy(*_DRIFT_KEY, "val", "value")
        .agg(*aliased_columns(change="sum(change)"))
    )
    categorical_groups = deltas.where("value IS NULL").groupBy(*_DRIFT_KEY)
    numeric_deltas = deltas.where("value IS NOT NULL")
    numeric_groups = with_running_totals(
        numeric_deltas, {"gap": "change"}, ["value"], _DRIFT_KEY
    ).groupBy(*_DRIFT_KEY)
    distances = categorical_groups.agg(
        *aliased_columns(distance="sum(abs(change)) / 2")
    ).union(
        numeric_groups.agg(*aliased_columns(distance="max(abs(gap_before + change))"))
    )
    comparable_periods = periods.where("previous_period IS NOT NULL").drop(
        "next_period"
    )
    return comparable_periods.join(
        distances.hint("merge"), list(_DRIFT_KEY), "left"
    ).selectExpr(
        "* EXCEPT (distance)",
        "IF(n > 0 AND n_previous > 0, least(distance, 1), NULL) AS distance",
    )


def _value_counts(df: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    with_period = df.selectExpr(f"{period} AS _period", *map(quoted, columns)).where(
        "_period IS NOT NULL"
    )
    numeric_names = numeric_columns(with_period, exclude=["_period"])
    text_values = unpivot_text_columns(
        with_period, [c for c in columns if c not in numeric_names], ["_period"]
    )
    numeric_values = unpivot_numeric_columns(
        with_period, numeric_names, ["_period"]
    ).selectExpr("_period", f"{column_name_at(numeric_names)} AS column_name", "value")
    values = text_values.unionByName(numeric_values, allowMissingColumns=True)
    return (
        values.groupBy(
            *aliased_columns(period="_period"), "column_name", "val", "value"
        )
        .agg(*aliased_columns(uses="count(*)"))
        .selectExpr("*", "val IS NOT NULL OR value IS NOT NULL AS is_present")
    )
