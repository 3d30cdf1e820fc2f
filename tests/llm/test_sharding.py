import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)
from vigilmesh.llm.queries import balanced_shards
from vigilmesh.llm.sharding import MoveGroup, select_balanced_moves, shard_documents


def get_relative_shard_sizes(rows, n_shards):
    """Assert that each shard's slots are contiguous and return shard sizes relative to the mean."""
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )
    loads = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(n_shards)
    ]
    return [load * n_shards / sum(loads) for load in loads]


def test_query_balances_shards_and_colocates_identical_texts(spark, tables):
    rows = balanced_shards(spark, tables).collect()
    assert all(0.99 < load < 1.01 for load in get_relative_shard_sizes(rows, 8))
    shards_by_checksum = defaultdict(set)
    for row in rows:
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert len(shards_by_checksum) < len(rows) and {
        len(shards) for shards in shards_by_checksum.values()
    } == {1}


def test_label_propagation_finds_planted_communities(spark):
    rng = random.Random(0)
    intra_community_pairs = [
        pair
        for start in range(0, 400, 8)
        for pair in combinations(range(start, start + 8), 2)
    ]
    edges = [pair for pair in intra_community_pairs if rng.random() < 0.6] + [
        (None, 1),
        (3, 3),
        (5, 9999),
    ]
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 10 + n % 30)) for n in range(500)]
    )

    def count_cut_edges(**options):
        rows = shard_documents(
            docs_df, 4, make_documents_df(spark, edges, "a long, b long"), **options
        ).collect()
        assert all(0.97 < load < 1.03 for load in get_relative_shard_sizes(rows, 4))
        shard_by_doc_id = {row.doc_id: row.shard for row in rows}
        return sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges[:-3])

    assert count_cut_edges(max_rounds=10) < 0.3 * count_cut_edges(max_rounds=0)


def test_quotas_split_group_larger_than_one_shard(tight):
    rows = [(n, generate_text(0 if n % 3 == 0 else n, 10)) for n in range(1200)]
    assignments = shard_documents(
        make_documents_df(tight, rows), 8, max_rounds=3
    ).collect()
    assert all(0.98 < load < 1.02 for load in get_relative_shard_sizes(assignments, 8))
    assert (
        max(Counter(row.shard for row in assignments if row.doc_id % 3 == 0).values())
        > 120
    )


def test_assigns_slots_to_edge_case_rows_regardless_of_partitioning(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows()).selectExpr(
        "*", "1 AS shard", "2 AS node", "3 AS size"
    )
    rows = shard_documents(docs_df, 3).collect()
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(row[:3] for row in rows) == sort_rows(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert len(get_relative_shard_sizes(rows, 3)) == 3
    assert sort_rows(shard_documents(docs_df.repartition(5), 3).collect()) == sort_rows(
        rows
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(make_documents_df(spark, []), 8).collect() == []


@settings(database=None)
@given(
    st.lists(
        st.tuples(st.permutations(range(4)), st.integers(1, 9), st.integers(1, 5))
    ),
    st.lists(st.integers(90, 110), min_size=4, max_size=4),
)
def test_selected_moves_never_push_shard_further_out_of_bounds(proposed_moves, loads):
    moves = [
        MoveGroup(*shards[:2], n, size, gain)
        for n, (shards, size, gain) in enumerate(proposed_moves)
    ]
    selected_moves, new_loads = select_balanced_moves(moves, loads, 95, 105)
    for shard, load in enumerate(loads):
        delta = sum(
            move.size * ((move.target == shard) - (move.shard == shard))
            for move in selected_moves
        )
        assert min(95, load) <= new_loads[shard] == load + delta <= max(105, load)


def test_full_shards_can_still_swap():
    moves = [
        MoveGroup(0, 1, 0, 5, 1),
        MoveGroup(1, 0, 0, 5, 3),
        MoveGroup(1, 0, 1, 5, 1),
    ]
    assert select_balanced_moves(moves, [100, 100], 100, 100) == (moves[:2], [100, 100])
