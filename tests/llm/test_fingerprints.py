import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import edit_distance
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    sort_rows,
)
from vigilmesh.llm.edit_distance import (
    edit_distance_lower_bounds,
    symbols_of,
    is_within_edit_distance,
)
from vigilmesh.llm.edit_embedding import EditEmbedding
from vigilmesh.llm.fingerprints import (
    _EditMatcher,
    fingerprint,
    fingerprint_texts,
    fingerprint_similarity,
    with_edit_classes,
)


def add_typos(text, seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "y" + text[pos]]) + text[pos + 1 :]
    return text


def compute_fingerprint_similarity(left, right):
    return np.mean(np.equal(*EditEmbedding().fingerprints([left, right])))


@settings(deadline=None, max_examples=500, database=None)
@given(st.text("ab😀", max_size=14), st.text("ab😀", max_size=14), st.integers(0, 15))
def test_is_within_edit_distance_matches_brute_force(left, right, max_distance):
    assert is_within_edit_distance(left, right, max_distance) == (
        edit_distance(left, right) <= max_distance
    )


@pytest.mark.parametrize("seed", range(12))
def test_is_within_edit_distance_is_exact_for_long_texts(seed):
    text = generate_text(seed, 40) + "a" * 100
    shifted = text[5 * seed : 200] + "x" * (10 * seed) + add_typos(text[200:], seed, 20)
    for variant in (add_typos(text, seed, 1 + 8 * seed) + "!", shifted):
        distance = edit_distance(text, variant)
        assert is_within_edit_distance(
            text, variant, distance
        ) and not is_within_edit_distance(text, variant, distance - 1)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.text("ab😀", max_size=14),
    st.lists(st.text("ab😀", max_size=14), min_size=1, max_size=4),
    st.integers(0, 15),
)
def test_lower_bounds_never_exceed_edit_distance(text, candidates, depth):
    bounds = edit_distance_lower_bounds(
        symbols_of(text), [*map(symbols_of, candidates)], depth
    )
    assert all(bounds <= [edit_distance(text, candidate) for candidate in candidates])


@pytest.mark.parametrize("length", [1, 63, 64, 65, 128, 300])
def test_lower_bounds_converge_to_edit_distance_as_depth_increases(length):
    text = (generate_text(length, 10) + "a" * 140 + generate_text(0, 40))[:length]
    candidates = [
        "",
        text,
        text[9:],
        "x" * 70 + text,
        generate_text(2, 30),
        add_typos(text + "b" * 9, 0, 9),
    ]
    bounds = [
        edit_distance_lower_bounds(
            symbols_of(text), [*map(symbols_of, candidates)], depth
        )
        for depth in (0, 1, 40, 64, 65, 129, 300)
    ]
    assert (np.diff(bounds, axis=0) >= 0).all()
    assert list(bounds[-1]) == [
        edit_distance(text, candidate) for candidate in candidates
    ]


def test_random_walk_positions_match_stepwise_simulation():
    embedding = EditEmbedding(walks=3, seed=5)
    texts = [generate_text(1, 6000), generate_text(2, 100), "é😀" * 128, "a", ""]
    sampled_steps = embedding.sampled_steps(np.array([len(text) for text in texts]))
    for text, steps, positions in zip(texts, sampled_steps, embedding.sample(texts)[1]):
        for walk in range(embedding.walks):
            path = [0]
            for step in range(steps[walk].max()):
                pos = path[-1]
                path.append(
                    pos
                    + (pos < len(text) and embedding.moves_on(walk, step, text[pos]))
                )
            assert [path[step] for step in steps[walk]] == list(positions[walk])


def test_batched_fingerprints_match_unbatched_with_bounded_memory():
    embedding = EditEmbedding()
    texts = ["", "é😀", *(generate_text(seed, 100) for seed in range(126))]
    unbatched = np.vstack([embedding.fingerprints([text]) for text in texts])
    tracemalloc.start()
    try:
        batched = embedding.fingerprints(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (batched == unbatched).all() and peak_bytes < 6 << 20


def test_similarity_decreases_with_edit_distance():
    texts = [generate_text(seed, 400) for seed in range(20)]
    similarities = [
        np.mean(
            [
                compute_fingerprint_similarity(text, add_typos(text, 0, count))
                for text in texts
            ]
        )
        for count in (0, 2, 20, 200)
    ]
    assert similarities == sorted(similarities, reverse=True)
    assert (
        similarities[0] == 1
        and similarities[1] > 0.9
        and compute_fingerprint_similarity(*texts[:2]) < 0.05
    )


def test_suffix_of_very_long_text_affects_fingerprint():
    prefix = generate_text(0, 20_000)
    assert (
        0.2
        < compute_fingerprint_similarity(
            prefix + generate_text(1, 20_000), prefix + generate_text(2, 20_000)
        )
        < 0.6
    )


def test_fingerprint_depends_only_on_text(spark):
    fingerprinted_df = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "print", fingerprint()
    )
    for _, text, actual, self_similarity in fingerprinted_df.select(
        "*", fingerprint_similarity("print", "print")
    ).collect():
        assert (actual, self_similarity) == (
            fingerprint_texts([text or ""])[0].as_py(),
            1,
        )


def test_clusters_near_duplicates_but_not_shared_prefixes(spark):
    originals = [generate_text(seed, 300) for seed in range(40)]
    near_duplicates = [
        add_typos(replace_random_words(text, n, 2), n, 5)
        for n, text in enumerate(originals)
    ]
    same_prefix = [
        f"{text[:-400]}{generate_text(text, 100, 'de')[:400]}" for text in originals
    ]
    result_df = with_edit_classes(
        make_documents_df(spark, enumerate(originals + near_duplicates + same_prefix))
    )
    component_ids = [row.component_id for row in sorted(result_df.collect())]
    assert component_ids == [*range(40), *range(40), *range(80, 120)]


def test_some_bands_start_after_first_quarter_of_walk():
    lengths = np.array([500, 2000, 5000, 50_000])
    first_steps = EditEmbedding().sampled_steps(lengths).min(axis=2)
    assert (first_steps.max(axis=1) > 2 * lengths / 4).all()


def test_clusters_duplicates_with_added_header_or_footer(spark):
    originals = [
        generate_text(seed, 800)[: (2000, 5000)[seed % 2]] for seed in range(30)
    ]
    lines = [
        generate_text(seed, 40, "de")[: (40, 60, 100)[seed % 3]] for seed in range(30)
    ]
    with_header = [f"{line}\n{text}" for line, text in zip(lines, originals)]
    with_footer = [f"{text}\n{line}" for line, text in zip(lines, originals)]
    result_df = with_edit_classes(
        make_documents_df(spark, enumerate(originals + with_header + with_footer))
    )
    assert [row.component_id for row in sorted(result_df.collect())] == [*range(30)] * 3


def test_shared_padding_does_not_cause_all_pairs_comparison(spark):
    padded = [generate_text(seed, 100) + "click here\n" * 250 for seed in range(300)]
    texts = [*padded, add_typos(padded[0], 0, 3), "ha" * 900, "ha" * 901]
    duplicates = (
        with_edit_classes(make_documents_df(spark, enumerate(texts)))
        .where("NOT kept")
        .collect()
    )
    assert sorted((row.doc_id, row.component_id) for row in duplicates) == [
        (300, 0),
        (302, 301),
    ]
    matcher = _EditMatcher(
        0.9, fingerprint_texts(padded), pa.array(padded, pa.binary())
    )
    assert (
        max(len(matcher.likely(index, np.arange(index))) for index in range(250, 300))
        < 20
    )


def test_clusters_padded_texts_with_short_distinct_prefixes(spark):
    padding = "click here\n" * 250
    dissimilar = [generate_text(seed, 100)[:700] + padding for seed in range(60)]
    similar = [generate_text(seed, 40)[:150] + padding for seed in range(60, 100)]
    result_df = with_edit_classes(
        make_documents_df(spark, enumerate(dissimilar + similar))
    )
    assert [row.component_id for row in sorted(result_df.collect())] == [
        *range(60),
        *[60] * 40,
    ]


@pytest.mark.parametrize("way", [1, -1])
def test_candidate_pruning_keeps_all_pairs_within_max_distance(way):
    texts = [
        (generate_text(n, 100)[: 450 + 3 * n] + "click here\n" * 250)[::way]
        for n in range(60)
    ]
    matcher = _EditMatcher(0.9, pa.array([bytes(8)] * 60), pa.array(texts, pa.binary()))
    candidates = np.arange(59, 0, -1)
    matches = [
        n
        for n in candidates
        if is_within_edit_distance(texts[0], texts[n], len(texts[n]) // 10)
    ]
    assert set() < set(matches) <= set(matcher.likely(0, candidates)) < set(candidates)


def test_handles_edge_case_rows(spark):
    result = with_edit_classes(
        make_documents_df(spark, make_edge_case_rows())
    ).collect()
    assert len(result) == len(make_edge_case_rows())
    assert sort_rows(
        (row.doc_id, row.component_id) for row in result if not row.kept
    ) == sort_rows([(2, 1), (None, 6), (2**63 - 1, 6)])
