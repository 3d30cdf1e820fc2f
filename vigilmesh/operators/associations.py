"""Association measures for numeric, categorical and mixed pairs of columns.

Missing values are handled by pairwise deletion: each pair uses all rows where both are present.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from vigilmesh.functions.sql import array_of, aliased_columns, quoted
from vigilmesh.operators.columns import unpivot_numeric_columns
from vigilmesh.operators.pair_moments import PairMoments, block_moments
from vigilmesh.session import checkpoint, create_local_dataframe


def pearson_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` and row count ``n`` for each ``column_a`` preceding ``column_b``.

    All pairs share a single scan: each task computes their moments with matrix products. Calling
    ``corr`` once per pair would require hundreds of separate aggregates.
    """
    pairs = list(combinations(columns, 2))

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            for batch in batches
        )
        partials = (partial for block in blocks for partial in block_moments(block))
        total = reduce(PairMoments.merge, partials, PairMoments.empty(len(pairs)))
        yield pa.record_batch({"pair": np.arange(len(pairs)), **total._asdict()})

    schema = "pair bigint, " + ", ".join(
        f"{name} double" for name in PairMoments._fields
    )
    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS c{i}" for i, name in enumerate(columns))
    )
    # Each pair has one row per partition. Shift their means to the largest partition's origin.
    offsets = [
        f"origin_{axis} - max_by(origin_{axis}, n) OVER (PARTITION BY pair) + offset_{axis} AS d{axis}"
        for axis in "xy"
    ]
    merge_exprs = {
        a + b: f"sum({a}{b} + n * d{a} * d{b}) - sum(n * d{a}) * sum(n * d{b}) / sum(n)"
        for a, b in ("xx", "yy", "xy")
    }
    moments = (
        numeric_df.mapInArrow(compute_partition_moments, schema)
        .where("n > 0")
        .selectExpr("*", *offsets)
        .groupBy("pair")
        .agg(*aliased_columns(n="bigint(sum(n))", **merge_exprs))
    )
    r = "IF(xx > 0 AND yy > 0, greatest(-1D, least(1D, xy / sqrt(xx) / sqrt(yy))), NULL) AS r"
    return _fill_missing_pairs(
        moments, dict(enumerate(pairs)), ("column_a", "column_b"), r
    )


def uncertainties(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute Theil's U as ``coefficient``: the share of ``column_x`` entropy ``column_y`` explains."""
    # Both directions of a pair share the same joint counts.
    pair_ids = {(min(pair), max(pair)): index for index, pair in enumerate(pairs)}
    pair_values = array_of(
        f"struct({index}L AS pair, string({quoted(x)}) AS x, string({quoted(y)}) AS y)"
        for (x, y), index in pair_ids.items()
    )
    joint_counts = checkpoint(
        df.selectExpr(f"inline({pair_values})")
        .where("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair", "x", "y")
        .agg(*aliased_columns(uses="count(*)"))
    )
    total_per_pair = broadcast(
        joint_counts.groupBy("pair").agg(*aliased_columns(n="sum(uses)"))
    )
    # Add the marginal counts of x (null y) and y (null x) to the joint counts.
    counts = joint_counts.groupingSets(
        [("pair", "x", "y"), ("pair", "x"), ("pair", "y")], "pair", "x", "y"
    ).agg(*aliased_columns(uses="sum(uses)"))
    entropy = "sum(uses / n * log1p((n - uses) / uses))"
    entropies = (
        counts.join(total_per_pair, "pair")
        .groupBy("pair", "n")
        .agg(
            *aliased_columns(
                hx=f"{entropy} FILTER (WHERE y IS NULL)",
                hy=f"{entropy} FILTER (WHERE x IS NULL)",
                hxy=f"{entropy} FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)",
            )
        )
    )
    directed_stats = entropies.selectExpr(
        "n",
        "hx + hy - hxy AS information",
        "inline(array((2 * pair AS id, hx AS h), (2 * pair + 1 AS id, hy AS h))) AS (pair, h)",
    )
    ratio = "greatest(0D, least(1D, information / h))"
    coefficient = f"CASE WHEN h = 0 THEN 1D WHEN h > 0 THEN {ratio} END AS coefficient"
    requested_pairs = {
        2 * pair_ids[min(x, y), max(x, y)] + (x > y): (x, y) for x, y in pairs
    }
    return _fill_missing_pairs(
        directed_stats, requested_pairs, ("column_x", "column_y"), coefficient
    )


def variance_ratios(
    df: DataFrame, categories: Sequence[str], numbers: Sequence[str]
) -> DataFrame:
    """Compute the correlation ratio ``eta`` for each ``category_column`` and ``number_column``.

    Eta is the square root of the ratio of between-category variance to total variance.
    """
    labels = array_of(f"string({quoted(column)})" for column in categories)
    # Subtract the column minimum to preserve precision for large values such as epoch timestamps.
    minimum_per_column = (
        unpivot_numeric_columns(df, numbers)
        .groupBy("pos")
        .agg(*aliased_columns(lo="min(value)"))
    )
    group_stats = checkpoint(
        unpivot_numeric_columns(df, numbers, keep=[f"{labels} AS labels"])
        .join(broadcast(minimum_per_column), "pos")
        .selectExpr(
            "pos", "value - lo AS value", "posexplode(labels) AS (category_pos, label)"
        )
        .where("value IS NOT NULL AND label IS NOT NULL")
        .groupBy(expr(f"bigint(category_pos * {len(numbers)} + pos) AS pair"), "label")
        .agg(
            *aliased_columns(
                n="count(*)",
                mean="avg(value)",
                squares="var_pop(value) * count(*)",
                lowest="min(value)",
                highest="max(value)",
            )
        )
    )
    mean_per_pair = broadcast(
        group_stats.groupBy("pair").agg(
            *aliased_columns(overall="sum(n * mean) / sum(n)")
        )
    )
    sums_of_squares = (
        group_stats.join(mean_per_pair, "pair")
        .groupBy("pair")
        .agg(
            *aliased_columns(
                n="sum(n)",
                within="sum(squares)",
                between="sum(n * pow(mean - overall, 2))",
                varies="min(lowest) < max(highest)",
            )
        )
    )
    ratio = "sqrt(`between` / (`between` + `within`))"
    eta = f"CASE WHEN varies THEN {ratio} WHEN NOT varies THEN 0D END AS eta"
    pairs = dict(enumerate(product(categories, numbers)))
    return _fill_missing_pairs(
        sums_of_squares, pairs, ("category_column", "number_column"), eta
    )


def _fill_missing_pairs(
    stats: DataFrame,
    pairs: Mapping[int, tuple[str, str]],
    name_columns: tuple[str, str],
    measure_expr: str,
) -> DataFrame:
    """Label ``stats`` (at most one row per pair) with column names and add any missing pairs."""
    pairs_df = create_local_dataframe(
        stats.sparkSession,
        [(index, *pair) for index, pair in pairs.items()],
        f"pair bigint, {name_columns[0]} string, {name_columns[1]} string",
    )
    joined = pairs_df.join(broadcast(stats), "pair", "left")
    return joined.selectExpr(*name_columns, "coalesce(n, 0) AS n", measure_expr)
