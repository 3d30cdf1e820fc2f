import random
from functools import partial

import duckdb
import pytest
from pyspark.sql.functions import expr

from tests.llm.brute_force import cluster_by_jaccard, shingles, find_component_roots
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    sort_rows,
)
from vigilmesh.errors import InputError
from vigilmesh.llm.components import connected_components
from vigilmesh.llm.linking import cluster_candidates, build_sketch_nodes
from vigilmesh.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from vigilmesh.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates
from vigilmesh.session import create_local_dataframe


def make_borderline_corpus():
    """Return texts that are close to the similarity threshold, keyed by document ID.

    Includes a group on both sides of the threshold, a transitive chain of near-duplicates,
    shared boilerplate, and a pair exactly at the threshold.
    """
    base = generate_text(0, 200)
    boilerplate = generate_text(1, 80)
    chain_text = generate_text(2, 150)
    texts = [
        base,
        base.upper(),
        *(replace_random_words(base, seed, 1 + seed % 6) for seed in range(90)),
    ]
    for step in range(25):
        texts.append(chain_text := replace_random_words(chain_text, step, 2))
    texts += [
        f"{boilerplate} {generate_text(seed, seed % 20)}" for seed in range(100, 150)
    ]
    words = [f"w{index}" for index in range(24)]
    texts += [
        " ".join(words),
        "\n".join(words[:21]),
        " ".join(words[4:]),
        "",
        None,
        " ",
        "a b",
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


def test_clusters_match_all_pairs_comparison(session):
    texts = make_borderline_corpus()
    result_df = near_duplicate_classes(
        make_documents_df(session, texts.items()), MinHashSettings(0.85)
    )
    expected = [
        (doc_id, len(shingles(texts[doc_id])), root, doc_id == root)
        for doc_id, root in cluster_by_jaccard(texts, 85).items()
    ]
    assert sort_rows(result_df.drop("text").collect()) == sort_rows(expected)


def test_query_matches_reference_sql(spark, tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tables}/documents.parquet").create_view("documents")
        expected = conn.sql(NEAR_DUPLICATES_SQL).fetchall()
    assert sort_rows(near_duplicates(spark, tables).collect()) == sort_rows(expected)


def test_handles_edge_case_rows(spark):
    result_df = near_duplicate_classes(make_documents_df(spark, make_edge_case_rows()))
    dropped = result_df.where("NOT kept").select("doc_id", "component_id").collect()
    assert sort_rows(dropped) == sort_rows([(5, 4), (None, 6), (2**63 - 1, 6)])
    assert sort_rows(result_df.select("text", "n_shingles").collect()) == sort_rows(
        (text, len(shingles(text))) for _, text in make_edge_case_rows()
    )


def test_keeps_one_row_per_cluster_even_with_identical_rows(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, make_edge_case_rows())
    )
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip([1, 2, 3, 4, 6, 6, None, -(2**63), 7, 8])
    )


def test_large_cluster_needs_one_comparison_per_member(spark):
    comparisons = spark.sparkContext.accumulator(0)

    class AcceptAllMatcher:
        def __init__(self, counter, sketches, texts):
            self.counter = counter

        def likely(self, index, candidates):
            return candidates

        def verify(self, left, right):
            self.counter.add(1)
            return True

    docs_df = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    nodes_df = build_sketch_nodes(docs_df, expr("struct(0 AS sketch)"))
    postings_df = nodes_df.selectExpr("node", "explode(array(1, 2, 3)) AS key")
    clusters_df = cluster_candidates(
        docs_df, nodes_df, postings_df, partial(AcceptAllMatcher, comparisons)
    )
    assert clusters_df.groupBy("component_id").count().collect() == [(0, 5000)]
    assert comparisons.value == 4999


def test_connected_components_handles_long_paths_stars_and_cycles(spark):
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(900, 1100)),
        (2001, 2000),
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3200, 3400)) for _ in range(250)
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    assert dict(components_df.collect()) == find_component_roots(
        {n for edge in edges for n in edge}, edges
    )


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"threshold": 0.2, "sketch_size": 8}]
)
def test_rejects_settings_that_would_miss_matches(settings):
    with pytest.raises(InputError):
        MinHashSettings(**settings)
