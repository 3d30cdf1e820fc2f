"""Joins to lookup tables of unknown size, with skew handling for hot join keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StructField

from vigilmesh.functions.sql import quoted_column_list, literal, quoted
from vigilmesh.session import (
    BROADCAST_BYTES,
    INLINE_ENTRIES,
    TASK_ROWS,
    checkpoint,
    shuffle_partitions,
)

_ROW_OVERHEAD_BYTES = 48


@dataclass(frozen=True)
class Lookup:
    """A key-value mapping, inlined as a map literal if small and joined as a table otherwise."""

    entries: Mapping | DataFrame
    value_type: str

    @classmethod
    def from_table(cls, lookup_df: DataFrame) -> "Lookup":
        """Build a lookup from a two-column table of unique keys and their values."""
        max_entries = INLINE_ENTRIES.of(lookup_df.sparkSession)
        head = lookup_df.take(max_entries + 1)
        value_type = lookup_df.schema[1].dataType.simpleString()
        return cls(dict(head) if len(head) <= max_entries else lookup_df, value_type)

    def apply(
        self,
        df: DataFrame,
        key_col: str,
        output_col: str,
        unjoined: DataFrame | None = None,
    ) -> DataFrame:
        """Set ``output_col`` to the lookup value for ``key_col``, or null if there is no match.

        When chaining lookups, pass the original DataFrame as ``unjoined``. Hot keys are then
        counted on it, which avoids recomputing the earlier joins.
        """
        if isinstance(self.entries, DataFrame):
            key_expr = f"{quoted(key_col)} AS _key"
            keys_df = None if unjoined is None else unjoined.selectExpr(key_expr)
            join = make_lookup_joiner(
                self.entries.toDF("_key", "_value"), ["_key"], "left", keys_df
            )
            joined_df = join(df.selectExpr("*", key_expr))
            return joined_df.withColumn(output_col, expr("_value")).drop(
                "_key", "_value"
            )
        lookup_expr = f"try_element_at({literal(self.entries)}, {quoted(key_col)})"
        value_expr = (
            f"CAST({lookup_expr if self.entries else 'NULL'} AS {self.value_type})"
        )
        return df.withColumn(output_col, expr(value_expr))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with at most one row per key (inner, left, semi or anti).

    The lookup is scanned first to estimate its size, so it should be stored or checkpointed. A
    small lookup is broadcast. Otherwise both sides are shuffled and hot keys are salted.
    """
    return make_lookup_joiner(lookup_df, keys, how)(df)


def make_lookup_joiner(
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_df: DataFrame | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``lookup_join`` function that estimates the lookup's size only once.

    Hot keys are counted on ``keys_df`` if given, otherwise on the DataFrame being joined.
    """
    can_broadcast = estimate_size_bytes(lookup_df) <= BROADCAST_BYTES.of(
        lookup_df.sparkSession
    )

    def join(df: DataFrame) -> DataFrame:
        if can_broadcast:
            return df.join(broadcast(lookup_df), list(keys), how)
        if df.isStreaming:
            return df.join(lookup_df, list(keys), how)
        hot_keys_df = _find_hot_keys(df if keys_df is None else keys_df, keys)
        return _salted_join(df, lookup_df, broadcast(hot_keys_df), list(keys), how)

    return join


def make_deduplicator(
    df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``distinct`` function for subsets of ``df`` that shuffles only duplicate-key rows.

    If ``df`` has fewer partitions than there are cores, all rows are shuffled to use every core.
    """
    if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism:
        return lambda subset_df: subset_df.distinct()
    key_expr = f"xxhash64({quoted_column_list(keys)}) AS _copy_key"
    key_counts = df.selectExpr(key_expr).groupBy("_copy_key").count()
    duplicate_keys = checkpoint(
        key_counts.where("count > 1").selectExpr("_copy_key", "TRUE AS _repeated")
    )
    if duplicate_keys.isEmpty():
        return lambda subset_df: subset_df
    flag_duplicates = make_lookup_joiner(duplicate_keys, ["_copy_key"], "left")

    def deduplicate(subset_df: DataFrame) -> DataFrame:
        flagged_df = flag_duplicates(subset_df.selectExpr("*", key_expr))
        deduped_df = flagged_df.where("_repeated IS NULL").union(
            flagged_df.where("_repeated").distinct()
        )
        return deduped_df.drop("_copy_key", "_repeated")

    return deduplicate


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the memory footprint of the rows in a hash table, in bytes."""
    row_bytes = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES}L", *map(_field_size_sql, df.schema)]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0]


def _field_size_sql(field: StructField) -> str:
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, NumericType | BooleanType):
        return "8"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"16 + 8L * coalesce(array_size({name}), 0)"
    string_size = f"16 + coalesce(octet_length(string({name})), 0)"
    if isinstance(data_type, ArrayType):
        return f"{string_size} + 16L * coalesce(array_size({name}), 0)"
    return string_size


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed the per-task row limit, with the number of salts each needs.

    Only the top N keys are kept, where N is the number of shuffle partitions: no other key can
    have more rows than an average partition.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    max_task_rows = TASK_ROWS.of(df.sparkSession)
    return checkpoint(
        df.groupBy(*keys)
        .agg(expr("count(*) AS _rows"))
        .where(f"_rows > {max_task_rows}")
        .orderBy(desc("_rows"))
        .limit(n_partitions)
        .selectExpr(
            *keys,
            f"int(least(ceil(_rows / {max_task_rows}), {4 * n_partitions})) AS _salts",
        )
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys_df: DataFrame,
    keys: list[str],
    how: str,
) -> DataFrame:
    """Join with hot keys salted by source partition ID and their lookup rows replicated."""
    n_partitions = shuffle_partitions(df.sparkSession)
    # Null keys never match, so they can be spread across all partitions.
    has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
    n_salts = f"IF({has_null_key}, {n_partitions}, coalesce(_salts, 1))"
    salted_df = df.join(hot_keys_df, keys, "left").selectExpr(
        "* EXCEPT (_salts)", f"pmod(spark_partition_id(), {n_salts}) AS _salt"
    )
    salted_lookup_df = lookup_df.join(hot_keys_df, keys, "left").selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
