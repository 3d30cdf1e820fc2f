"""Feature standardisation using the mean and population standard deviation."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from vigilmesh.errors import NoTrainingRecordsError
from vigilmesh.functions.sql import array_of, literal, aliased_columns, quoted
from vigilmesh.operators.columns import column_name_at, unpivot_numeric_columns
from vigilmesh.session import create_local_dataframe

_SCALER_SCHEMA = "pos int, feature string, n bigint, mean double, scale double, minimum double, maximum double"


class FeatureScale(NamedTuple):
    """One feature's scaling statistics, fitted on training data. A constant feature has scale 1."""

    feature: str
    n: int
    mean: float
    scale: float
    minimum: float
    maximum: float


class ValuePart(NamedTuple):
    """Summary statistics for a subset of a feature's values."""

    n: int
    mean: float
    variance: float
    minimum: float
    maximum: float

    @classmethod
    def copies(cls, n: int, value: float) -> "ValuePart":
        return cls(n, value, 0.0, value, value)


def feature_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mean``, ``minimum``, ``maximum`` and ``squares`` per group and feature.

    ``squares`` is the sum of squared deviations from the mean. Non-finite values are ignored.
    """
    moments = (
        unpivot_numeric_columns(df, columns, keep=by)
        .where("value IS NOT NULL")
        .groupBy(*by, "pos")
        .agg(
            *aliased_columns(
                n="count(*)",
                mean="IF(min(value) = max(value), min(value), avg(value))",
                squares="var_pop(value) * count(*)",
                minimum="min(value)",
                maximum="max(value)",
            )
        )
    )
    return moments.selectExpr(f"{column_name_at(columns)} AS feature", "*")


def with_scale(moments: DataFrame) -> DataFrame:
    """Add ``scale``. A constant feature gets scale 1, so it standardises to 0."""
    return moments.selectExpr(
        "*", "IF(minimum = maximum, 1D, sqrt(squares / n)) AS scale"
    )


def fit_scales(df: DataFrame, columns: Sequence[str]) -> tuple[FeatureScale, ...]:
    """Fit the mean and scale of every column, in the order given."""
    fitted = with_scale(feature_moments(df, columns)).selectExpr(*FeatureScale._fields)
    scales = {row.feature: FeatureScale(*row) for row in fitted.collect()}
    if len(scales) < len(columns):
        raise NoTrainingRecordsError
    return tuple(scales[column] for column in columns)


def combine_partial_scales(feature: str, parts: Sequence[ValuePart]) -> FeatureScale:
    """Compute a feature's scale by merging statistics of disjoint subsets covering all its values."""
    non_empty = [part for part in parts if part.n]
    if not non_empty:
        raise NoTrainingRecordsError
    n = sum(part.n for part in non_empty)
    lo = min(part.minimum for part in non_empty)
    hi = max(part.maximum for part in non_empty)
    if lo == hi:
        return FeatureScale(feature, n, lo, 1.0, lo, hi)
    mean = math.fsum(part.n * part.mean for part in non_empty) / n
    sum_squares = math.fsum(
        part.n * (part.variance + (part.mean - mean) ** 2) for part in non_empty
    )
    return FeatureScale(feature, n, mean, math.sqrt(sum_squares / n), lo, hi)


def scaler_table(spark: SparkSession, scales: Sequence[FeatureScale]) -> DataFrame:
    """Return one row per feature with its statistics and index (``pos``) in the feature vector."""
    return create_local_dataframe(
        spark, [(pos, *scale) for pos, scale in enumerate(scales)], _SCALER_SCHEMA
    )


def standardize_sql(scales: Sequence[FeatureScale]) -> str:
    """Build SQL for the standardised feature vector, computed as doubles and cast to floats."""
    return array_of(
        f"float(({quoted(stats.feature)} - {literal(stats.mean)}) / {literal(stats.scale)})"
        for stats in scales
    )


def cumulative_moments(moments: DataFrame, period: str) -> DataFrame:
    """Convert per-period ``feature_moments`` into cumulative moments through each period.

    Each period contributes its own sum of squares plus a term for the difference between its mean
    and the preceding running mean (Chan, Golub and LeVeque, 1979). All terms are non-negative,
    which avoids catastrophic cancellation.
    """
    window = f"PARTITION BY feature ORDER BY {quoted(period)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    over_preceding = f"OVER ({window} 1 PRECEDING)"
    over_running = f"OVER ({window} CURRENT ROW)"
    mean_delta = f"mean - sum(n * mean) {over_preceding} / sum(n) {over_preceding}"
    correction = (
        f"pow({mean_delta}, 2) * n * sum(n) {over_preceding} / sum(n) {over_running}"
    )
    return moments.selectExpr(
        "*", f"squares + coalesce({correction}, 0) AS added"
    ).selectExpr(
        quoted(period),
        "feature",
        f"sum(n) {over_running} AS n",
        f"sum(n * mean) {over_running} / sum(n) {over_running} AS mean",
        f"sum(added) {over_running} AS squares",
        f"min(minimum) {over_running} AS minimum",
        f"max(maximum) {over_running} AS maximum",
    )


def summarize_scaled_drift(
    test_df: DataFrame, scales: Sequence[FeatureScale]
) -> DataFrame:
    """Summarise each scaled test feature and count the values outside its training range."""
    return (
        unpivot_numeric_columns(test_df, [scale.feature for scale in scales])
        .join(broadcast(scaler_table(test_df.sparkSession, scales)), "pos")
        .groupBy("feature")
        .agg(
            *aliased_columns(
                n_test="count(value)",
                test_mean="avg((value - mean) / scale)",
                test_deviation="stddev_pop((value - mean) / scale)",
                n_below="count_if(value < minimum)",
                n_above="count_if(value > maximum)",
            )
        )
    )
