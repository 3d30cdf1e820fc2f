"""Document sharding by balanced label propagation (Ugander and Backstrom, 2013).

Linked nodes start in random shards of equal size. In each round, a join finds the shard that holds
most of each node's neighbours. A node proposes moving there if that cuts fewer edges, and defers
to any higher-priority neighbour with a proposal, so every move reduces the edge cut. Quotas then
accept as many moves as the shard size bounds allow. Isolated nodes do not affect the edge cut, so
they are assigned last to balance the shards, large nodes before small ones.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, crc32, expr, length

from vigilmesh.errors import InputError
from vigilmesh.functions.sql import literal, aliased_columns
from vigilmesh.llm.components import symmetrize_edges
from vigilmesh.llm.corpus import text_bytes, text_digest
from vigilmesh.llm.narrow_tables import narrow_checkpoint
from vigilmesh.operators.lookups import lookup_join
from vigilmesh.operators.ordering import (
    with_position,
    with_running_totals,
    with_shuffled_position,
)
from vigilmesh.session import create_local_dataframe, shuffle_partitions

# Quotas are computed on the driver, which collects a few aggregates for each pair of shards.
MAX_SHARDS = 1024
_MAX_MOVE_GROUPS = 1 << 14
_LINKED, _LARGE, _SMALL = range(3)


class MoveGroup(NamedTuple):
    """Proposed moves from one shard to another, accepted or rejected as a unit."""

    shard: int
    target: int
    lot: int
    size: int
    gain: int


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    slack: float = 0.005,
    max_rounds: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and a contiguous ``slot`` per row.

    A row's size is the UTF-8 byte length of its text plus 1; null text is treated as empty. Rows
    with identical text are linked, as are the id pairs in ``links``. No move pushes a shard beyond
    the relative tolerance ``slack`` from the mean size, so a group larger than a shard is split.
    Duplicate rows and rows with null ids get their own slots. Slots are in seeded random order.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise InputError(f"the number of shards must lie between 1 and {MAX_SHARDS}")
    metadata_df = docs.select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        text_digest(),
    )
    indexed_df = with_shuffled_position(
        narrow_checkpoint(metadata_df), ["doc_id", "digest"], seed
    )
    nodes_df = narrow_checkpoint(
        indexed_df.withColumnRenamed("position", "node").drop("group_size")
    )
    n_nodes, total_size = nodes_df.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    slice_sql = f"node DIV {n_nodes // (4 * shuffle_partitions(docs.sparkSession)) + 1}"

    edges_df = narrow_checkpoint(
        symmetrize_edges(_build_node_links(nodes_df, links)).distinct()
    )
    linked_df = narrow_checkpoint(
        edges_df.selectExpr("node", f"{_LINKED} AS tier").distinct()
    )
    size_tier = expr(f"IF(size > {total_size // max(n_nodes, 1)}, {_LARGE}, {_SMALL})")
    tiered_df = lookup_join(nodes_df.drop("digest"), linked_df, ["node"], "left")
    tiered_df = tiered_df.withColumn("tier", coalesce("tier", size_tier))
    cumulative_df = narrow_checkpoint(
        with_running_totals(tiered_df, {"bytes": "size"}, ["node"], ["tier"], slice_sql)
    )
    tier_sizes = defaultdict(int, cumulative_df.groupBy("tier").sum("size").collect())

    def assign_tier(tier: int, loads: Sequence[int]) -> DataFrame:
        return _fill_shards(
            cumulative_df.where(col("tier") == tier), tier_sizes[tier], loads
        )

    mean_load = total_size / n_shards
    isolated_size = total_size - tier_sizes[_LINKED]
    load_bounds = (
        math.floor(mean_load * (1 - slack)) - isolated_size,
        math.ceil(mean_load * (1 + slack)),
    )
    assigned_df = assign_tier(_LINKED, [0] * n_shards)
    loads = _compute_shard_loads(assigned_df, n_shards)
    for round_no in range(max_rounds):
        proposals_df = _propose_moves(
            assigned_df,
            edges_df,
            f"{seed}, {round_no}",
            max(_MAX_MOVE_GROUPS // n_shards**2, 1),
        )
        group_rows = (
            proposals_df.groupBy("shard", "target", "lot").sum("size", "gain").collect()
        )
        accepted, loads = select_balanced_moves(
            [MoveGroup(*row) for row in group_rows], loads, *load_bounds
        )
        if not accepted:
            break
        assigned_df = _apply_moves(assigned_df, proposals_df, accepted)

    assigned_df = assigned_df.unionByName(assign_tier(_LARGE, loads))
    assigned_df = narrow_checkpoint(
        assigned_df.unionByName(
            assign_tier(_SMALL, _compute_shard_loads(assigned_df, n_shards))
        )
    )
    positioned_df = with_position(assigned_df, ["node"], ["shard"], slice_sql)
    return positioned_df.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "position AS slot"
    )


def select_balanced_moves(
    move_groups: Sequence[MoveGroup], loads: Sequence[int], min_load: int, max_load: int
) -> tuple[list[MoveGroup], list[int]]:
    """Return the move groups that push no shard further out of bounds, and the resulting loads.

    All groups are accepted initially, so that moves in opposite directions offset each other. Each
    overloaded or underloaded shard then reverts the groups with the lowest gain per byte.
    """
    accepted = set(move_groups)
    new_loads = list(loads)
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for group in sorted(
        move_groups, key=lambda group: (-group.gain / group.size, group)
    ):
        incoming[group.target].append(group)
        outgoing[group.shard].append(group)
        new_loads[group.target] += group.size
        new_loads[group.shard] -= group.size

    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        if new_loads[shard] > max(max_load, loads[shard]):
            group = incoming[shard].pop()
        elif new_loads[shard] < min(min_load, loads[shard]):
            group = outgoing[shard].pop()
        else:
            continue
        pending_shards += [group.shard, group.target]
        if group in accepted:
            accepted.remove(group)
            new_loads[group.target] -= group.size
            new_loads[group.shard] += group.size
    return sorted(accepted), new_loads


def _build_node_links(nodes_df: DataFrame, links: DataFrame | None) -> DataFrame:
    """Link each duplicate text to its first node, and map ``links`` from doc ids to node ids."""
    groups_df = nodes_df.groupBy("digest").agg(
        F.min("node").alias("other"), count("*").alias("copies")
    )
    duplicate_groups_df = narrow_checkpoint(groups_df.where("copies > 1"))
    edges_df = lookup_join(nodes_df, duplicate_groups_df, ["digest"]).select(
        "node", "other"
    )
    if links is None:
        return edges_df
    node_lookup_df = narrow_checkpoint(nodes_df.groupBy("doc_id").agg(F.min("node")))
    explicit_edges_df = lookup_join(
        links.toDF("source", "sink"), node_lookup_df.toDF("source", "node"), ["source"]
    )
    explicit_edges_df = lookup_join(
        explicit_edges_df, node_lookup_df.toDF("sink", "other"), ["sink"]
    )
    return edges_df.union(explicit_edges_df.select("node", "other"))


def _compute_shard_loads(assigned_df: DataFrame, n_shards: int) -> list[int]:
    sizes = dict(assigned_df.groupBy("shard").sum("size").collect())
    return [sizes.get(shard, 0) for shard in range(n_shards)]


def _fill_shards(
    cumulative_df: DataFrame, total_size: int, loads: Sequence[int]
) -> DataFrame:
    """Range-partition nodes by cumulative size so the least loaded shards reach the same load."""
    target_load = min(
        (total_size + load_sum) / n
        for n, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    split_points = list(accumulate(max(target_load - load, 0.0) for load in loads[:-1]))
    shard_sql = f"size(filter({literal([0.0, *split_points])}, cut -> cut <= bytes_before + size / 2)) - 1"
    return cumulative_df.selectExpr(
        "node", "doc_id", "size", "text_crc32", f"{shard_sql} AS shard"
    )


def _propose_moves(
    assigned_df: DataFrame, edges_df: DataFrame, salt: str, groups_per_pair: int
) -> DataFrame:
    """Return moves that reduce the edge cut, such that no two moving nodes are neighbours."""
    labels_df = assigned_df.selectExpr("node AS other", "shard AS target")
    neighbour_counts_df = (
        lookup_join(edges_df, labels_df, ["other"]).groupBy("node", "target").count()
    )
    aggregations = aliased_columns(
        best=f"max(struct(count, xxhash64({salt}, node, target), target))",
        at_home="sum(IF(target = shard, count, 0))",
    )
    candidates_df = narrow_checkpoint(
        neighbour_counts_df.join(assigned_df.hint("merge"), "node")
        .groupBy("node", "shard", "size")
        .agg(*aggregations)
        .selectExpr(
            "node", "shard", "size", "best.target", "best.count - at_home AS gain"
        )
        .where("gain > 0")
    )
    priority_edges_df = edges_df.where(
        f"xxhash64({salt}, other) < xxhash64({salt}, node)"
    )
    deferred_df = lookup_join(
        priority_edges_df, candidates_df.selectExpr("node AS other"), ["other"], "semi"
    )
    proposals_df = candidates_df.join(
        deferred_df.select("node").distinct().hint("merge"), "node", "anti"
    )
    return narrow_checkpoint(
        proposals_df.selectExpr(
            "*", f"int(pmod(xxhash64(node, {salt}), {groups_per_pair})) AS lot"
        )
    )


def _apply_moves(
    assigned_df: DataFrame, proposals_df: DataFrame, accepted: Sequence[MoveGroup]
) -> DataFrame:
    accepted_df = create_local_dataframe(
        assigned_df.sparkSession,
        (group[:3] for group in accepted),
        "shard int, target int, lot int",
    )
    moves_df = proposals_df.join(broadcast(accepted_df), accepted_df.columns).select(
        "node", "target"
    )
    joined_df = assigned_df.join(moves_df.hint("merge"), "node", "left")
    return narrow_checkpoint(
        joined_df.withColumn("shard", coalesce("target", "shard")).drop("target")
    )
