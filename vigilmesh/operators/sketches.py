"""Single-pass approximate statistics for tables where exact profiling would shuffle too much."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from vigilmesh.functions.sql import array_of, literal, aliased_columns, quoted
from vigilmesh.operators.columns import (
    is_present,
    column_name_at,
    unpivot_numeric_columns,
    pad_missing_columns,
)
from vigilmesh.operators.profiling import PERCENTILES
from vigilmesh.session import checkpoint

# 2^15 registers give a standard error of 0.6% and use at most 32 KB per column.
_LOG2_REGISTERS = 15


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Count each column's non-null, non-NaN values (``n``) and estimate its distinct count."""
    # Hash first so that HyperLogLog accepts any data type and does not skip empty strings.
    hashes = array_of(
        f"IF({is_present(df, column)}, xxhash64({quoted(column)}), NULL)"
        for column in df.columns
    )
    estimate = f"hll_sketch_estimate(hll_sketch_agg(hashed, {_LOG2_REGISTERS}))"
    unpivoted = df.selectExpr(f"posexplode({hashes}) AS (pos, hashed)")
    return (
        pad_missing_columns(unpivoted, len(df.columns))
        .groupBy("pos")
        .agg(
            *aliased_columns(
                n="count(hashed)", distinct_estimate=f"least({estimate}, count(hashed))"
            )
        )
        .selectExpr(
            f"{column_name_at(df.columns)} AS column_name", "n", "distinct_estimate"
        )
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per group and column, with a rank error of at most ``rank_error * n``."""
    probabilities = literal([pct / 100 for pct in PERCENTILES])
    estimates = f"percentile_approx(value, {probabilities}, {round(1 / rank_error)})"
    return (
        unpivot_numeric_columns(df, columns, keep=by)
        .where("value IS NOT NULL")
        .groupBy(*by, "pos")
        .agg(*aliased_columns(n="count(*)", estimates=estimates))
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            *by,
            f"{column_name_at(columns)} AS column_name",
            f"int({literal(PERCENTILES)}[place]) AS pct",
            "n",
            "estimate",
        )
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find all values with relative frequency at least ``support``, and none below ``support - error``.

    Uses lossy counting (Manku and Motwani, 2002): each batch emits only the values whose relative
    frequency in that batch exceeds ``error``. The long tail is never shuffled, and
    ``count_estimate`` undercounts by at most ``error * n_values``, regardless of row order.
    """

    def count_heavy_hitters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pos, column in enumerate(batch.columns):
                non_null = column.drop_null()
                counts = pc.value_counts(non_null)
                heavy_hitters = counts.filter(
                    pc.greater(counts.field("counts"), error * len(non_null))
                )
                # Append a null-valued sentinel row that holds the batch's non-null count.
                values = pa.concat_arrays(
                    [heavy_hitters.field("values"), pa.nulls(1, column.type)]
                )
                frequencies = [
                    *heavy_hitters.field("counts").to_pylist(),
                    len(non_null),
                ]
                yield pa.record_batch(
                    {
                        "pos": [pos] * len(frequencies),
                        "val": values,
                        "uses": frequencies,
                    }
                )

    strings_df = df.selectExpr(
        *(f"string({quoted(name)}) AS c{i}" for i, name in enumerate(columns))
    )
    value_counts = checkpoint(
        strings_df.mapInArrow(
            count_heavy_hitters, "pos bigint, val string, uses bigint"
        )
        .groupBy("pos", "val")
        .agg(*aliased_columns(uses="sum(uses)"))
    )
    total_per_column = value_counts.where("val IS NULL").selectExpr(
        "pos", "uses AS n_values"
    )
    return (
        value_counts.where("val IS NOT NULL")
        .join(broadcast(total_per_column), "pos")
        .where(f"uses >= ({support}BD - {error}BD) * n_values")
        .selectExpr(
            f"{column_name_at(columns)} AS column_name",
            "val",
            "uses AS count_estimate",
            "n_values",
        )
    )
