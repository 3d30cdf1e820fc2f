import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import remove_repeats_naive
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)
from vigilmesh.errors import InputError
from vigilmesh.llm.queries import repeated_passages
from vigilmesh.llm.repeated_spans import remove_repeated_spans
from vigilmesh.llm.segments import Segments, split_into_segments
from vigilmesh.llm.suffix_sort import sort_suffixes

BYTE_FRAGMENTS = [
    b"\x00",
    b"\xff",
    b"ab",
    b"a" * 19,
    b"abcdefghijklmnopqrstuvwxyz0123456789",
]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=40),
    st.integers(1, 70),
    st.floats(0, 1),
)
def test_sorts_suffixes_and_flags_run_starts(fragments, depth, split_fraction):
    data = b"".join(fragments)
    starts = np.arange(max(len(data) - depth + 1, 0))
    groups = np.split(starts, [int(split_fraction * len(starts))])
    sorted_starts, is_run_start = sort_suffixes(
        np.frombuffer(data, np.uint8),
        starts,
        np.array([len(group) for group in groups]),
        depth,
    )
    expected = sorted(
        (n, data[pos : pos + depth]) for n, group in enumerate(groups) for pos in group
    )
    assert sorted(sorted_starts) == list(starts)
    assert [data[pos : pos + depth] for pos in sorted_starts] == [
        prefix for _, prefix in expected
    ]
    assert list(is_run_start) == [a != b for a, b in zip([None, *expected], expected)]


def make_overlapping_rows():
    rng = random.Random(0)
    passage = generate_text(0, 120, "ru")
    phrase = "a phrase that all of them use"
    rows = [
        (100 + n, f"{generate_text(n, 8)}{phrase}{generate_text(-n, 8)} " * (1 + n % 2))
        for n in range(1, 200)
    ]
    for doc_id in rng.sample(range(1000, 1100), 60):
        start = rng.randrange(len(passage))
        rows.append(
            (
                doc_id,
                generate_text(doc_id, 3) + passage[start : start + rng.randint(20, 90)],
            )
        )
    digits = "".join(map(str, range(100)))
    boundary_cases = [
        digits[:60],
        digits[60:120],
        digits[35:85],
        digits[:49],
        digits[:50],
        "ab" * 400,
    ]
    return [
        *rows,
        *enumerate(boundary_cases, 20),
        (20, digits[:60] + "!"),
        (24, "?" + digits[60:115]),
    ]


@pytest.mark.parametrize("window", [16, 50])
def test_span_removal_matches_brute_force(session, window):
    rows = make_overlapping_rows() + make_edge_case_rows()
    expected = [
        (
            *row,
            len((row[1] or "").encode()),
            sum(end - start for start, end in spans),
            spans,
            kept_bytes,
        )
        for row, (kept_bytes, spans) in zip(rows, remove_repeats_naive(rows, window))
    ]
    result = remove_repeated_spans(make_documents_df(session, rows), window).collect()
    actual = [
        (*row[:4], list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_query_returns_checksum_of_remaining_bytes(spark, small_tables):
    table = pq.read_table(f"{small_tables}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = [
        (doc_id, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for (doc_id, _), (kept_bytes, spans) in zip(
            rows, remove_repeats_naive(rows, 50)
        )
    ]
    result_df = repeated_passages(spark, small_tables).select(
        "doc_id", "n_spans", "kept_sha256"
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_rejects_window_shorter_than_anchor(spark):
    with pytest.raises(InputError):
        remove_repeated_spans(make_documents_df(spark, []), window=15)


@pytest.mark.parametrize("compress", [False, True])
def test_segments_cover_each_window_once_after_pack_round_trip(compress):
    texts = [generate_text(0, 300).encode(), b"a" * 50, b"ab" * 400]
    batch = pa.record_batch(
        {"doc_id": [5, -1, 2**62], "origin": [0, 0, 0], "text": texts}
    )
    segments, keys = split_into_segments(batch, 50, np.empty(0, np.uint64))
    packed = segments.pack(np.array([1, 7, len(keys) - 8]), compress)
    unpacked = Segments.unpack(pa.table(packed), 50, compress)
    assert list(unpacked.anchors(50)) == list(keys)
    assert [
        (doc_id, start + n, text.as_py()[n : n + 50])
        for doc_id, start, n_windows, text in zip(*unpacked)
        for n in range(n_windows)
    ] == [
        (doc_id, start, text[start : start + 50])
        for doc_id, text in zip(batch["doc_id"].to_pylist(), texts)
        for start in range(len(text) - 49)
    ]
