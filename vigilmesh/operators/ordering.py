"""Row positions and running totals within groups that are too large for one task.

A plain window sorts a whole group in a single task. Here each group is split into ordered
slices that are numbered independently. Only the per-slice totals, a few numbers each, are
combined in one task to compute each slice's starting offset.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vigilmesh.functions.numbers import random_key
from vigilmesh.functions.sql import quoted_column_list, aliased_columns, quoted
from vigilmesh.operators.lookups import lookup_join
from vigilmesh.session import SORT_ROWS, checkpoint, shuffle_partitions

# Many small slices balance evenly across tasks and sort faster than a few large ones.
_MIN_SLICE_BITS = 10
_ROW_COUNT_INCREMENT = "1L"


def with_running_totals(
    df: DataFrame,
    value_exprs: Mapping[str, str],
    order: Sequence[str],
    by: Sequence[str] = (),
    slice_expr: str | None = None,
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each named, non-null value expression.

    These are the sums over the group's preceding rows and over the whole group. ``order`` holds
    ascending SQL expressions that uniquely order the rows of a group. If given, ``slice_expr``
    must be non-decreasing in that order, and each slice must fit in a task. Otherwise slices
    come from range partitioning, at the cost of a checkpoint and an extra shuffle.
    """
    if slice_expr is None:
        partitioned_df = df.repartitionByRange(*map(expr, [*map(quoted, by), *order]))
        # Every job resamples the range bounds, so both uses below must read the same checkpoint.
        sliced_df = checkpoint(
            partitioned_df.selectExpr("*", "spark_partition_id() AS _slice")
        )
    else:
        sliced_df = df.selectExpr("*", f"{slice_expr} AS _slice")

    group_key = [f"{key} AS _group" for key in _null_safe_group_key(by)]
    join_keys = ["_slice", "_group"] if by else ["_slice"]
    group_window = f"PARTITION BY {quoted_column_list(by)}" if by else ""
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_window = (
        f"PARTITION BY {quoted_column_list(join_keys)} ORDER BY {', '.join(order)}"
    )
    offset_exprs = []
    local_sum_exprs = []
    output_exprs = []
    for name, value_expr in value_exprs.items():
        offset_exprs += [
            f"coalesce(sum(_{name}) OVER ({group_window} ORDER BY _slice {preceding_frame}), 0) AS _{name}_start",
            f"sum(_{name}) OVER ({group_window}) AS {name}_total",
        ]
        if value_expr == _ROW_COUNT_INCREMENT:
            local_sum_exprs.append(f"row_number() OVER ({slice_window}) - 1 AS _{name}")
        else:
            local_sum_exprs.append(
                f"coalesce(sum({value_expr}) OVER ({slice_window} {preceding_frame}), 0) AS _{name}"
            )
        output_exprs += [f"_{name}_start + _{name} AS {name}_before", f"{name}_total"]
    total_exprs = aliased_columns(
        **{f"_{name}": f"sum({value_expr})" for name, value_expr in value_exprs.items()}
    )
    slice_totals_df = sliced_df.groupBy(*by, "_slice").agg(*total_exprs)
    offsets_df = slice_totals_df.selectExpr("_slice", *group_key, *offset_exprs)
    # Apply the window first, so the rows are sorted before the join widens them.
    local_sums_df = sliced_df.selectExpr("*", *group_key).selectExpr(
        "*", *local_sum_exprs
    )
    # Size estimates cannot distinguish the two sides; unhinted, Spark might broadcast the large one.
    joined_df = local_sums_df.join(offsets_df.hint("shuffle_hash"), join_keys)
    return joined_df.selectExpr(*map(quoted, df.columns), *output_exprs)


def with_position(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    slice_expr: str | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``."""
    if slice_expr is None:
        sort_keys = [expr(key) for key in [*map(quoted, by), *order]]
        return with_presorted_position(
            df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys), by
        )
    numbered_df = with_running_totals(
        df, {"members": _ROW_COUNT_INCREMENT}, order, by, slice_expr
    )
    return numbered_df.withColumnsRenamed(
        {"members_before": "position", "members_total": "group_size"}
    )


def with_presorted_position(
    df: DataFrame, by: Sequence[str] = (), slice_expr: str = "spark_partition_id()"
) -> DataFrame:
    """Add the ``with_position`` columns to already sorted rows, without repartitioning them.

    A group's rows in each slice must be contiguous within one partition. Slice offsets are added
    with a lookup join. Partitioning may differ between jobs, so the rows are checkpointed.
    """
    numbered_df = checkpoint(
        df.selectExpr(
            "*", f"{slice_expr} AS _slice", "monotonically_increasing_id() AS _number"
        )
    )
    join_key = f"struct({quoted_column_list([*by, '_slice'])}) AS _key"
    group_window = f"PARTITION BY {quoted_column_list(by)}" if by else ""
    slice_sizes_df = numbered_df.groupBy(*by, "_slice").agg(
        *aliased_columns(_rows="count(*)", _last="max(_number)")
    )
    offsets_df = slice_sizes_df.selectExpr(
        join_key,
        f"sum(_rows) OVER ({group_window} ORDER BY _slice) - 1 - _last AS _shift",
        f"sum(_rows) OVER ({group_window}) AS group_size",
    )
    return lookup_join(
        numbered_df.selectExpr("*", join_key), checkpoint(offsets_df), ["_key"]
    ).selectExpr(*map(quoted, df.columns), "_number + _shift AS position", "group_size")


def with_shuffled_position(
    df: DataFrame, id_cols: Sequence[str], seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``with_position`` columns using a seeded random order that differs per group.

    Random keys are uniform, so their leading bits give balanced slices without sampling. The rows
    are counted first so that partition and slice sizes stay bounded as the input grows.
    """
    spark = df.sparkSession
    n_partitions = max(
        shuffle_partitions(spark), math.ceil(df.count() / SORT_ROWS.of(spark))
    )
    slice_bits = max(_MIN_SLICE_BITS, (4 * n_partitions).bit_length())
    sort_key = random_key(seed, [*by, *id_cols])
    slice_expr = f"shiftright({sort_key}, {64 - slice_bits})"
    # Repartition first. This keeps the incompressible random keys out of the shuffle, and each
    # slice is then counted by one task instead of once per input partition.
    partitioned_df = df.repartition(
        n_partitions, *map(expr, [slice_expr, *_null_safe_group_key(by)])
    )
    # Spark radix-sorts a single numeric key in linear time, leaving the window few comparisons.
    # The presort buffers a task's rows twice, so use it only for tasks up to half the configured size.
    if n_partitions >= 2 * shuffle_partitions(spark):
        partitioned_df = partitioned_df.sortWithinPartitions(expr(sort_key))
    return with_position(
        partitioned_df, [sort_key, *map(quoted, id_cols)], by, slice_expr
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ranked by the ``order`` columns descending.

    Spark drops lower-ranked rows within each input partition, so a hot key shuffles few rows.
    """
    order_desc = ", ".join(f"{quoted(column)} DESC" for column in order)
    row_number_expr = f"row_number() OVER (PARTITION BY {quoted_column_list(keys)} ORDER BY {order_desc})"
    return (
        df.selectExpr("*", f"{row_number_expr} AS _recency")
        .where("_recency = 1")
        .drop("_recency")
    )


def _null_safe_group_key(by: Sequence[str]) -> list[str]:
    """Wrap group columns in a struct so an equi-join matches nulls and reuses the window shuffle."""
    return [f"struct({quoted_column_list(by)})"] if by else []
