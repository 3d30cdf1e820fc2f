"""Cluster verified near-duplicates from candidate lists without materializing candidate pairs.

Identical texts are deduplicated into one node. Each candidate list uses its smallest node as its
hub, and lists with the same hub are merged into a cell, so any two nodes in a list share a cell.
Cells are partitioned into small blocks, the hub is replicated to each block, and a task computes a
spanning forest of the block's verified edges. This resolves a near-duplicate group of any size with
one comparison per member. Only unmatched nodes, those not connected to the hub within their block,
are then compared with the rest of their cell, in tiles of bounded size. A candidate pair is skipped
only if its two nodes are already connected.
"""

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    inline,
    length,
    struct,
)

from vigilmesh.llm.components import connected_components
from vigilmesh.llm.corpus import (
    join_on_digest,
    restore_columns,
    text_bytes,
    text_digest,
)
from vigilmesh.llm.narrow_tables import narrow_checkpoint
from vigilmesh.operators.lookups import lookup_join
from vigilmesh.operators.ordering import with_running_totals
from vigilmesh.session import TuningThreshold, checkpoint, shuffle_partitions

# Target bytes of text on each side of a comparison tile.
TILE_BYTES = TuningThreshold("spark.vigilmesh.llm.tileBytes", 2 * 1024 * 1024)
_BLOCKS_PER_TILE = 8
# Added to every node's weight to bound the number of short texts in a block.
_NODE_OVERHEAD_BYTES = 2048
# Maximum number of blocks in a cell that a single task replicates a text to.
_BLOCKS_PER_BATCH = 4096


class Matcher(Protocol):
    """Compares the texts in one block, identified by their row indices."""

    def likely(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose sketches are similar enough to need verification."""

    def verify(self, index: int, candidate: int) -> bool:
        """Return whether the two full texts are near-duplicates."""


MatcherFactory = Callable[[pa.Array, pa.Array], Matcher]


def build_sketch_nodes(docs: DataFrame, signature: Column) -> DataFrame:
    """Return one row per distinct text with the fields of ``signature``, including ``sketch``.

    Texts with more exact duplicates get lower node IDs. They are the most likely originals of
    their near-duplicates, which makes them the best hubs.
    """
    signatures = docs.select(
        col("doc_id").cast("long"),
        text_digest(),
        (length(text_bytes()).cast("long") + _NODE_OVERHEAD_BYTES).alias("weight"),
        signature.alias("signature"),
    )
    texts = signatures.groupBy("digest", "weight").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        first("signature").alias("signature"),
    )
    node_id = "shiftleft(63L - floor(log2(copies)), 56) + monotonically_increasing_id() AS node"
    return checkpoint(texts.selectExpr(node_id, "* EXCEPT (signature)", "signature.*"))


def cluster_candidates(
    docs: DataFrame,
    nodes: DataFrame,
    postings: DataFrame,
    matcher_factory: MatcherFactory,
) -> DataFrame:
    """Verify nodes that share a ``key`` in ``postings`` and cluster them by connected component.

    Returns ``digest``, ``root`` and ``component_id`` for every text that has an exact duplicate
    or a verified match.
    """
    tile_bytes = TILE_BYTES.of(docs.sparkSession)
    members = _get_cell_members(nodes, postings)

    def compute_forests(assignments: DataFrame) -> DataFrame:
        return narrow_checkpoint(
            _verify_blocks(docs, nodes, assignments, matcher_factory)
        )

    edges = compute_forests(
        _build_hub_blocks(members, max(tile_bytes // _BLOCKS_PER_TILE, 1))
    )
    unmatched = edges.where("is_cut AND root != hub").select("hub", "node")
    if unmatched.count():
        with_roots = members.join(
            edges.select("hub", "node", "root").distinct(), ["hub", "node"]
        )
        edges = edges.union(
            compute_forests(_tile_unmatched_nodes(with_roots, unmatched, tile_bytes))
        )
    return _build_clusters(nodes, connected_components(edges.select("node", "root")))


def with_cluster_ids(
    docs: DataFrame, clusters: DataFrame, **extra_cols: Column
) -> DataFrame:
    """Add ``component_id``, the smallest document ID in the row's cluster, and a ``kept`` flag.

    Rows with null IDs are clustered but do not determine the cluster ID. A cluster that contains
    only null IDs gets a null ``component_id`` and is kept.
    """
    component = coalesce("component_id", col("doc_id").cast("long"))
    results = {
        **extra_cols,
        "component_id": component,
        "kept": component.eqNullSafe(col("doc_id")),
    }
    return restore_columns(join_on_digest(docs, clusters, "doc_id"), docs, results)


def keep_one_per_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep exactly one row per cluster, even if several rows share its smallest ID."""
    joined = join_on_digest(docs, clusters, "doc_id")
    row_num = expr("row_number() OVER (PARTITION BY root ORDER BY digest)")
    ranked = joined.where("root IS NOT NULL AND doc_id <=> component_id").withColumn(
        "place", row_num
    )
    unclustered = joined.where("root IS NULL")
    return restore_columns(
        unclustered.union(ranked.where("place = 1").drop("place")), docs, {}
    )


def _get_cell_members(nodes: DataFrame, postings: DataFrame) -> DataFrame:
    key_stats = postings.groupBy("key").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    hubs = narrow_checkpoint(key_stats.where("size > 1").drop("size"))
    members = lookup_join(postings, hubs, ["key"]).select("hub", "node").distinct()
    return narrow_checkpoint(
        members.join(nodes.select("node", "weight").hint("merge"), "node")
    )


def _build_hub_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    n_blocks = expr(f"least(ceil(sum(weight) / {block_bytes}), count(*) - 1) AS blocks")
    split_cells = narrow_checkpoint(
        members.groupBy("hub").agg(n_blocks).where("blocks > 1")
    )
    non_hub_members = lookup_join(
        members.where("node != hub"), split_cells, ["hub"], "left"
    )
    assignments = non_hub_members.selectExpr(
        "explode(array(node, hub)) AS member",
        "hub",
        "pmod(xxhash64(node), coalesce(blocks, 1)) AS block",
        "blocks IS NOT NULL AS is_cut",
    )
    return assignments.distinct().selectExpr(
        "member AS node",
        "* EXCEPT (member)",
        "member AS root",
        "true AS asks",
        "true AS answers",
    )


def _tile_unmatched_nodes(
    members: DataFrame, unmatched: DataFrame, tile_bytes: int
) -> DataFrame:
    """Tile each cell so that every unmatched node is paired with every other member once.

    Unmatched nodes are hashed into ``height`` rows, and members connected to the hub into ``width``
    columns. Each row also acts as an extra column for the rows below it, and is compared with
    itself in its first tile. This lower-triangular layout needs half the replication of a full
    grid, so each row can be half a tile high.

    Tiles are small but compute-intensive. They are assigned to tasks round-robin, fullest first,
    because hash partitioning and coalescing small partitions would put several in one task.
    """
    cells = narrow_checkpoint(unmatched.select("hub").distinct())
    members = lookup_join(members, cells, ["hub"], "semi")
    grids = members.groupBy("hub").agg(
        expr(f"ceil(2 * sum(IF(root != hub, weight, 0)) / {tile_bytes}) AS height"),
        expr(f"ceil(sum(IF(root = hub, weight, 0)) / {tile_bytes}) AS width"),
        expr("count_if(root != hub) AS strays"),
    )
    grids = with_running_totals(
        grids, {"tiles": _tile_row_offset("height")}, ["-strays", "hub"]
    )
    grids = grids.select("hub", "height", "width", "tiles_before")
    positions = lookup_join(members, narrow_checkpoint(grids), ["hub"]).selectExpr(
        "*",
        "IF(root = hub, -1, pmod(xxhash64(node), height)) AS row",
        "IF(root = hub, pmod(xxhash64(node), width), width + row) AS col",
    )

    row_tiles = positions.where("root != hub").withColumn(
        "col", expr("explode(sequence(0, col - 1))")
    )
    col_tiles = positions.where("row < height - 1").withColumn(
        "row", expr("explode(sequence(row + 1, height - 1))")
    )
    probe_side = row_tiles.selectExpr("*", "true AS asks", "col = 0 AS answers")
    candidate_side = col_tiles.selectExpr("*", "false AS asks", "true AS answers")
    return probe_side.union(candidate_side).selectExpr(
        "node",
        "hub",
        f"{_tile_row_offset('row')} + col AS block",
        f"int((tiles_before + block) % {shuffle_partitions(members.sparkSession)}) AS task",
        "true AS is_cut",
        "root",
        "asks",
        "answers",
    )


def _tile_row_offset(row: str) -> str:
    """Return SQL for the number of tiles before ``row``; each row is one longer than the last."""
    return f"{row} * width + {row} * ({row} - 1) DIV 2"


def _verify_blocks(
    docs: DataFrame,
    nodes: DataFrame,
    assignments: DataFrame,
    matcher_factory: MatcherFactory,
) -> DataFrame:
    """Shuffle texts to their assigned blocks and return each node's smallest connected node there.

    Blocks are hash-partitioned unless ``assignments`` has a ``task`` column.
    """
    assignments = narrow_checkpoint(assignments)
    assigned_nodes = nodes.select("node", "digest", "sketch").join(
        assignments.select("node").distinct().hint("merge"), "node"
    )
    texts = docs.select(text_digest(), text_bytes())
    texts = lookup_join(
        texts, narrow_checkpoint(assigned_nodes), ["digest"]
    ).dropDuplicates(["node"])
    batches = assignments.groupBy(
        "node", expr(f"block DIV {_BLOCKS_PER_BATCH} AS lot")
    ).agg(collect_list(struct(*assignments.drop("node").columns)).alias("places"))
    block_texts = texts.join(batches.hint("merge"), "node")
    if assignments.where(col("block") >= _BLOCKS_PER_BATCH).count():
        block_texts = block_texts.repartition("node", "lot")
    block_texts = block_texts.select("node", "sketch", "text", inline("places"))
    block_key = ["hub", "block"]
    if "task" in assignments.columns:
        block_texts = block_texts.repartitionById(
            shuffle_partitions(docs.sparkSession), "task"
        )
        block_key.append("task")

    def verify_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("node").combine_chunks().to_batches()[0]
        roots = _merge_verified_roots(
            matcher_factory(block["sketch"], block["text"]),
            *(np.array(block[name]) for name in ("root", "asks", "answers")),
        )
        edges = block.select(["hub", "is_cut", "node"]).append_column(
            "root", pa.array(roots)
        )
        return pa.Table.from_batches([edges])

    output_schema = "hub long, is_cut boolean, node long, root long"
    return block_texts.groupBy(*block_key).applyInArrow(verify_block, output_schema)


def _merge_verified_roots(
    matcher: Matcher, roots: np.ndarray, is_probe: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Merge the roots of verified pairs, skipping pairs that are already connected.

    If both nodes are probes, only the one with the larger initial root checks the pair.
    """
    initial_roots = roots.copy()
    for probe in np.flatnonzero(is_probe):
        is_eligible = is_candidate & (
            ~is_probe | (initial_roots < initial_roots[probe])
        )
        candidates = np.flatnonzero(is_eligible & (roots != roots[probe]))
        for candidate in matcher.likely(probe, candidates) if len(candidates) else ():
            if roots[probe] != roots[candidate] and matcher.verify(probe, candidate):
                low, high = sorted((roots[probe], roots[candidate]))
                roots[roots == high] = low
    return roots


def _build_clusters(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    texts = nodes.select("node", "digest", "first_id", "copies")
    clustered = narrow_checkpoint(
        lookup_join(texts, roots, ["node"], "left")
        .where("root IS NOT NULL OR copies > 1")
        .selectExpr("digest", "first_id", "coalesce(root, node) AS root")
    )
    cluster_ids = narrow_checkpoint(
        clustered.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return narrow_checkpoint(
        lookup_join(clustered.drop("first_id"), cluster_ids, ["root"])
    )
