"""Holdout splits, client partitions and mini-batches.

All randomness comes from a seeded hash of the row id, so results are independent of input order
and partitioning, and task retries are deterministic.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from vigilmesh.domain import BATCH_SIZE, CLIENT_CLASSES, DEFAULT_SEED
from vigilmesh.errors import InputError
from vigilmesh.functions.classes import N_CLASSES, class_counts
from vigilmesh.functions.numbers import random_key
from vigilmesh.functions.sql import array_of, literal, aliased_columns, quoted
from vigilmesh.operators.ordering import with_position, with_shuffled_position

_MIN_KEY_SENTINEL = -(2**63) - 1
# Each pass of the threshold search resolves up to 12 more bits, or 4,096 counts per bucket.
_SEARCH_SHIFTS = (52, 40, 28, 16, 4, 0)


def stable_holdout(
    df: DataFrame,
    row_id: Sequence[str],
    test_fraction: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_test``, true with probability ``test_fraction``, independently of other rows."""
    threshold = _MIN_KEY_SENTINEL + math.floor(_as_fraction(test_fraction) * 2**64)
    return df.selectExpr("*", f"{random_key(seed, row_id)} <= {threshold} AS is_test")


def exact_holdout(
    df: DataFrame,
    row_id: Sequence[str],
    test_fraction: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_test``, true for exactly ``ceil(test_fraction * n)`` random rows. Shuffles no rows."""
    key = random_key(seed, row_id)
    fraction = _as_fraction(test_fraction)
    (threshold,) = _find_key_thresholds(df, key, lambda n: [math.ceil(fraction * n)])
    return df.selectExpr("*", f"{key} <= {threshold} AS is_test")


def partition_uniformly(
    df: DataFrame, row_id: Sequence[str], n_clients: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``client_id``, splitting the rows into disjoint random partitions of nearly equal size.

    Produces the same assignment as ``partition_by_position`` without sorting or shuffling rows.
    """
    key = random_key(seed, row_id)
    thresholds = _find_key_thresholds(
        df, key, lambda n: [client * n // n_clients for client in range(n_clients)]
    )
    n_exceeded = " + ".join(f"int({key} > {threshold})" for threshold in thresholds)
    return df.selectExpr("*", f"{n_exceeded} - 1 AS client_id")


def partition_by_position(
    df: DataFrame, row_id: Sequence[str], n_clients: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each row's ``position`` in a global random order and the corresponding ``client_id``.

    Client c starts at position ``floor(c * n / n_clients)``.
    """
    return with_shuffled_position(df, row_id, seed).selectExpr(
        "* EXCEPT (group_size)",
        f"int(((position + 1) * {n_clients} - 1) DIV group_size) AS client_id",
    )


def partition_by_class(
    df: DataFrame,
    assignment: Mapping[int, Sequence[int]] = CLIENT_CLASSES,
    code: str = "class_code",
) -> DataFrame:
    """Add ``client_id``, replicating each row for every client that is assigned its class."""
    class_ids = sorted(
        {class_id for classes in assignment.values() for class_id in classes}
    )
    clients_by_class = {
        class_id: [c for c, classes in assignment.items() if class_id in classes]
        for class_id in class_ids
    }
    map_expr = f"CAST({literal(clients_by_class)} AS MAP<BIGINT, ARRAY<INT>>)"
    return df.selectExpr(
        "*", f"explode(try_element_at({map_expr}, {quoted(code)})) AS client_id"
    )


def client_records(
    partitioned: DataFrame,
    client_id: int,
    assignment: Mapping[int, Sequence[int]] = CLIENT_CLASSES,
) -> DataFrame:
    """Return one client's rows. Raises ``InputError`` if the client is not in ``assignment``."""
    if client_id not in assignment:
        raise InputError(
            f"there is no client {client_id}; the clients are {sorted(assignment)}"
        )
    return partitioned.where(f"client_id = {client_id}")


def partition_summary(
    df: DataFrame, by: Sequence[str] = ("client_id",), code: str = "class_code"
) -> DataFrame:
    """Return the row count ``n``, ``class_counts`` and observed ``classes`` for each group."""
    observed_classes = array_of(
        f"IF(class_counts[{class_id}] > 0, {class_id}L, NULL)"
        for class_id in range(N_CLASSES)
    )
    group_counts = df.groupBy(*by).agg(
        *aliased_columns(
            n=f"count({quoted(code)})", class_counts=class_counts(quoted(code))
        )
    )
    return group_counts.selectExpr("*", f"array_compact({observed_classes}) AS classes")


def assign_batches(
    df: DataFrame,
    row_id: Sequence[str],
    by: Sequence[str] = (),
    size: int = BATCH_SIZE,
    seed: int | None = None,
) -> DataFrame:
    """Add ``batch_no`` and ``batch_size``. The last batch of each group may be smaller.

    Rows are batched in id order, or in a random order per group if a seed is given.
    """
    if seed is None:
        numbered = with_position(df, [quoted(column) for column in row_id], by)
    else:
        numbered = with_shuffled_position(df, row_id, seed, by)
    return numbered.selectExpr(
        "* EXCEPT (position, group_size)",
        f"position DIV {size} AS batch_no",
        f"least({size}, group_size - position DIV {size} * {size}) AS batch_size",
    )


def _as_fraction(test_fraction: float) -> Fraction:
    if not 0 <= test_fraction <= 1:
        raise InputError(
            f"the held-out share must lie from 0 to 1, not {test_fraction}"
        )
    return Fraction(str(test_fraction))


def _find_key_thresholds(
    df: DataFrame, key: str, get_ranks: Callable[[int], list[int]]
) -> list[int]:
    """For each rank in ``get_ranks(row_count)``, find a threshold with exactly that many keys <= it.

    Uses radix selection: keys are bucketed by their leading bits, then the buckets that contain a
    threshold are refined with more bits. This takes two scans of the id columns for a million
    rows, and four for a trillion.
    """
    keys = df.selectExpr(f"{key} AS key")
    thresholds: dict[int, int] = {0: _MIN_KEY_SENTINEL}
    target_ranks: list[int] = []
    # Maps each unresolved rank to its threshold's lower bound and the number of keys below that.
    unresolved: dict[int, tuple[int, int]] = {}
    for shift in _SEARCH_SHIFTS:
        buckets = (
            keys.selectExpr(f"shiftright(key, {shift}) AS bucket")
            .groupBy("bucket")
            .count()
        )
        counts = sorted(map(tuple, buckets.collect()))
        if shift == _SEARCH_SHIFTS[0]:
            target_ranks = get_ranks(sum(n for _, n in counts))
            unresolved = {rank: (_MIN_KEY_SENTINEL, 0) for rank in target_ranks if rank}
        for rank, (lower_bound, n_below) in list(unresolved.items()):
            for bucket, n in (
                entry for entry in counts if entry[0] << shift >= lower_bound
            ):
                if n_below + n >= rank:
                    break
                n_below += n
            unresolved[rank] = (bucket << shift, n_below)
            if n_below + n == rank:
                thresholds[rank] = unresolved.pop(rank)[0] + 2**shift - 1
        if not unresolved:
            return [thresholds[rank] for rank in target_ranks]
        candidate_buckets = ", ".join(
            str(lower_bound >> shift) for lower_bound, _ in unresolved.values()
        )
        keys = keys.where(f"shiftright(key, {shift}) IN ({candidate_buckets})")
    raise InputError(
        "the rows cannot be split exactly, because their ids are not unique"
    )
