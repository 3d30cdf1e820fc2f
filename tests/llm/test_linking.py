from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
from pyspark import AccumulatorParam, TaskContext
from pyspark.sql.functions import expr

from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)
from vigilmesh.llm.fingerprints import with_edit_classes
from vigilmesh.llm.linking import (
    TILE_BYTES,
    _tile_unmatched_nodes,
    cluster_candidates,
    build_sketch_nodes,
)
from vigilmesh.session import create_local_dataframe


def test_skewed_bucket_of_non_matching_candidates_is_balanced_across_tasks(spark):
    class CounterAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return Counter()

        def addInPlace(self, acc, update):
            return acc + update

    class RejectAllMatcher:
        """Stub matcher that rejects all candidate pairs and counts them per stage and task."""

        def __init__(self, pair_counts, sketches, texts):
            self.pairs = pair_counts

        def likely(self, index, candidates):
            context = TaskContext.get()
            self.pairs.add(
                Counter({(context.stageId(), context.partitionId()): len(candidates)})
            )
            return candidates[:0]

    session = spark.newSession()
    session.conf.set(TILE_BYTES.setting, 200_000)
    pair_counts = session.sparkContext.accumulator(Counter(), CounterAccumulatorParam())
    docs_df = session.range(500).selectExpr("id AS doc_id", "string(id) AS text")
    nodes_df = build_sketch_nodes(docs_df, expr("struct(0 AS sketch)"))
    cluster_candidates(
        docs_df,
        nodes_df,
        nodes_df.selectExpr("node", "1 AS key"),
        partial(RejectAllMatcher, pair_counts),
    )

    last_stage, _ = max(pair_counts.value)
    pairs_per_task = [
        n for (stage, _), n in pair_counts.value.items() if stage == last_stage
    ]
    assert sum(pairs_per_task) == 500 * 499 // 2
    assert len(pairs_per_task) == 8 and max(pairs_per_task) < 1.5 * np.median(
        pairs_per_task
    )


def test_tiling_pairs_unmatched_node_with_each_cell_member_exactly_once(spark):
    roots = {node: 0 if node < 25 else node for node in range(60)}
    rows = [(0, node, 10, root) for node, root in roots.items()]
    members_df = create_local_dataframe(
        spark, rows, "hub long, node long, weight long, root long"
    )
    assignments = _tile_unmatched_nodes(
        members_df, members_df.where("root != hub"), 100
    ).collect()
    compared_pairs = [
        (left.node, right.node)
        for left, right in combinations(sorted(assignments), 2)
        if left.block == right.block
        and (left.asks and right.answers or right.asks and left.answers)
    ]
    assert sorted(compared_pairs) == [
        pair for pair in combinations(roots, 2) if roots[pair[1]]
    ]


def test_clusters_edge_case_rows_with_skewed_buckets(tight):
    padding = "click here\n" * 250
    dissimilar = [generate_text(seed, 100)[:700] + padding for seed in range(30)]
    similar = [generate_text(seed, 40)[:150] + padding for seed in range(30, 50)]
    skewed_rows = [
        *enumerate(dissimilar + similar, 100),
        (None, dissimilar[3]),
        (104, dissimilar[4]),
        (105, similar[7]),
    ]
    result = with_edit_classes(
        make_documents_df(tight, [*skewed_rows, *make_edge_case_rows()])
    ).collect()
    assert len(result) == len(skewed_rows) + len(make_edge_case_rows())
    assert sort_rows(
        (row.doc_id, row.component_id) for row in result if not row.kept
    ) == sort_rows(
        [
            (2, 1),
            (None, 6),
            (2**63 - 1, 6),
            (None, 103),
            *((n, 105) for n in range(130, 150)),
        ]
    )
