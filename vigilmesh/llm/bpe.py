"""Byte-level BPE encoding and decoding with a compiled tokenization automaton.

The results match the tokenizers library's ``encode(text, add_special_tokens=False)`` and
``decode(ids, skip_special_tokens=False)``, without truncation or padding.
"""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from vigilmesh.errors import InputError
from vigilmesh.llm.arrays import (
    decoded,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
)
from vigilmesh.llm.corpus import (
    limit_arrow_batch_size,
    apply_text_kernel,
    with_struct_fields,
)
from vigilmesh.llm.merge_automaton import compile_merges
from vigilmesh.llm.pre_splitting import (
    UNICODE_TO_BYTE,
    WordSplitter,
    is_byte_level,
    token_bytes,
)

_CHUNK_BYTES = 1 << 20


class BpeCodec:
    """A byte-level BPE tokenizer built from a ``tokenizer.json`` definition.

    It is serialised to the executors with each task; its size depends only on the vocabulary.
    """

    def __init__(self, description: dict):
        _validate_tokenizer(description)
        model = description["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        characters = [
            chr(code_point)
            for code_point in sorted(UNICODE_TO_BYTE, key=UNICODE_TO_BYTE.get)
        ]
        self.inner_symbols = np.array([vocabulary[c] for c in characters], np.int32)
        self.final_symbols = np.array(
            [vocabulary[c + suffix] for c in characters], np.int32
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        alphabet = np.union1d(self.inner_symbols, self.final_symbols).tolist()
        self.automaton = compile_merges(alphabet, merges)
        self.splitter = WordSplitter(description)
        self.added = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }

        # Without a decoder, tokens are output exactly as they appear in the vocabulary.
        self.separator = b" " if description["decoder"] is None else b""
        to_bytes = str.encode if description["decoder"] is None else token_bytes
        labels = {token_id: to_bytes(token) for token, token_id in vocabulary.items()}
        labels |= {token_id: token.encode() for token, token_id in self.added.items()}
        self.labels = pa.array(map(labels.get, range(max(labels) + 1)), pa.binary())

    @classmethod
    def from_file(cls, path: str | Path) -> "BpeCodec":
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: list[str]) -> pa.Array:
        """Return the token ids of each text. The automaton runs once per distinct word."""
        words, word_offsets = list(self.added), [0]
        for text in texts:
            words += self.splitter.split(text)
            word_offsets.append(len(words) - len(self.added))
        dict_encoded = pa.array(words, pa.binary()).dictionary_encode()

        data, offsets = flatten_bytes(dict_encoded.dictionary[len(self.added) :])
        symbols = self.inner_symbols.take(data)
        symbols[offsets[1:] - 1] = self.final_symbols.take(data[offsets[1:] - 1])
        tokens, counts = self.automaton.encode(symbols, np.diff(offsets))
        tokens = np.concatenate([np.array(list(self.added.values()), np.int32), tokens])
        counts = np.concatenate([np.ones(len(self.added), np.int64), counts])

        word_ids = dict_encoded.indices.to_numpy()[len(self.added) :]
        ids = tokens[
            concat_ranges(sizes_to_offsets(counts)[word_ids], counts[word_ids])
        ]
        return to_list_array(
            ids, np.diff(sizes_to_offsets(counts[word_ids])[word_offsets])
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids into text, skipping null and unknown ids."""
        sizes = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        labels = self.labels.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.labels)))
        )
        valid_offsets = sizes_to_offsets(np.asarray(labels.is_valid()))[
            sizes_to_offsets(sizes)
        ]
        joined = pc.binary_join(
            to_list_array(labels.drop_null(), np.diff(valid_offsets)), self.separator
        )
        return pa.array(decoded(joined), pa.string())


def encode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add ``token_ids``, empty for null text. Special tokens in a text map to their own ids."""
    limit_arrow_batch_size(docs.sparkSession)
    ids = apply_text_kernel(
        lambda texts: codec.encode(decoded(texts)), "array<int>", _CHUNK_BYTES
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add the ``decoded`` text of ``token_ids``: empty for null, with U+FFFD for invalid UTF-8."""

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            sizes = pc.list_value_length(token_ids).fill_null(0).to_numpy()
            for row_slice in slice_by_size(sizes, _CHUNK_BYTES):
                yield codec.decode(token_ids[row_slice])

    return df.withColumn("decoded", decode_batches("token_ids"))


def round_trip(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in one Python UDF pass instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(decoded(texts))
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(
        docs,
        apply_text_kernel(
            encode_and_decode, "token_ids array<int>, decoded string", _CHUNK_BYTES
        ),
    )


def _validate_tokenizer(description: dict) -> None:
    model = description["model"]
    decoder = description["decoder"]
    if model["type"] != "BPE" or not is_byte_level(description):
        raise InputError("only byte-level BPE tokenizers can be compiled")
    unsupported = [
        o
        for o in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(o)
    ]
    for token in description["added_tokens"]:
        unsupported += [
            o for o in ("single_word", "lstrip", "rstrip", "normalized") if token[o]
        ]
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise InputError(
            f"unsupported in a tokenizer: {', '.join(sorted(set(unsupported)))}"
        )
