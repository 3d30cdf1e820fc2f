import hashlib
import json
import random
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.brute_force import apply_merges_naive
from tests.llm.texts import make_documents_df, make_edge_case_rows, sort_rows
from vigilmesh.errors import InputError
from vigilmesh.llm.bpe import BpeCodec, decode, encode
from vigilmesh.llm.merge_automaton import compile_merges
from vigilmesh.llm.queries import bpe_round_trip

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
    "  ",
    "\x1c",
    "\x85",
    "Σ",
    "the",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, tokenizers_folder):
    path = tokenizers_folder / request.param
    return BpeCodec.from_file(path), Tokenizer.from_file(str(path))


def reference_round_trip(hf_tokenizer, text):
    ids = hf_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, hf_tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_naive_merges(seed):
    rng = random.Random(seed)
    merges = [
        (rng.randrange(new_id), rng.randrange(new_id), new_id)
        for new_id in range(2, 14)
    ]
    automaton = compile_merges([0, 1], merges)
    words = [word for size in range(1, 10) for word in product((0, 1), repeat=size)]
    expected = [apply_merges_naive(word, merges) for word in words]
    tokens, counts = automaton.encode(
        np.concatenate(words), np.array([len(w) for w in words])
    )
    assert [list(ids) for ids in np.split(tokens, np.cumsum(counts)[:-1])] == expected

    word_by_token = {
        ids[0]: word for word, ids in zip(words, expected) if len(ids) == 1
    }
    for left, right in product(word_by_token, repeat=2):
        is_valid_pair = apply_merges_naive(
            word_by_token[left] + word_by_token[right], merges
        ) == [left, right]
        assert automaton.has_arc(automaton.target[left], right) == is_valid_pair


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.one_of(st.text(max_size=8), st.sampled_from(EDGE_CASE_FRAGMENTS))).map(
        "".join
    )
)
def test_round_trip_matches_hf_tokenizer(both, text):
    codec, hf_tokenizer = both
    ids = codec.encode([text])
    assert (ids[0].as_py(), codec.decode(ids)[0].as_py()) == reference_round_trip(
        hf_tokenizer, text
    )


def test_bmp_character_encoding_matches_hf_tokenizer(both):
    codec, hf_tokenizer = both
    texts = [f"a{c}\N{COMBINING DOT BELOW}b!{c} " for c in map(chr, range(0xD800))]
    expected = hf_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert codec.encode(texts).to_pylist() == [encoding.ids for encoding in expected]


def test_edge_case_rows_match_hf_tokenizer(spark, both):
    codec, hf_tokenizer = both
    actual = decode(
        encode(make_documents_df(spark, make_edge_case_rows()), codec), codec
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (*row, *reference_round_trip(hf_tokenizer, row[1]))
        for row in make_edge_case_rows()
    )


def test_decode_handles_null_unknown_and_truncated_tokens(spark, both):
    codec, hf_tokenizer = both
    rows = [(1, None), (2, []), (3, [None, 300, 10**6, -1, 301]), (4, [172, 253])]
    decoded_df = decode(
        make_documents_df(spark, rows, "doc_id long, token_ids array<int>"), codec
    )
    expected = [
        "",
        "",
        hf_tokenizer.decode([300, 301]),
        hf_tokenizer.decode([172, 253]),
    ]
    assert [row.decoded for row in sorted(decoded_df.collect())] == expected


def test_round_trip_query_checksums_ids_and_decoded_text(
    spark, small_tables, tokenizers_folder
):
    hf_tokenizer = Tokenizer.from_file(str(tokenizers_folder / "word_bpe_49k.json"))
    expected = []
    for row in pq.read_table(f"{small_tables}/documents.parquet").to_pylist():
        ids, text = reference_round_trip(hf_tokenizer, row["text"])
        checksums = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        )
        expected.append((row["doc_id"], len(ids), *checksums))
    assert sort_rows(bpe_round_trip(spark, small_tables).collect()) == sort_rows(
        expected
    )


def test_rejects_invalid_merges_and_unsupported_config(tokenizers_folder):
    with pytest.raises(InputError):
        compile_merges([0, 1], [(3, 0, 2), (0, 1, 3)])
    config = json.loads(
        (tokenizers_folder / "byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(InputError, match="dropout"):
        BpeCodec(config)
