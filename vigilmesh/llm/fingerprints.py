"""Fingerprints that survive character edits, and the classes of near copies that they find."""

from dataclasses import replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from vigilmesh.errors import InputError
from vigilmesh.llm.arrays import to_binary_array, decoded, flatten_bytes
from vigilmesh.llm.corpus import apply_text_kernel
from vigilmesh.llm.edit_distance import (
    edit_distance_lower_bounds,
    symbols_of,
    is_within_edit_distance,
)
from vigilmesh.llm.edit_embedding import SAMPLES_PER_BAND, EditEmbedding
from vigilmesh.llm.linking import (
    cluster_candidates,
    build_sketch_nodes,
    with_cluster_ids,
)

_SAMPLE_BYTES = 2
_BAND_BYTES = SAMPLES_PER_BAND * _SAMPLE_BYTES
# Walks over many texts run side by side, which pays for large chunks.
_CHUNK_BYTES = 8 << 20
# Fewer candidates than this are verified sooner one by one than bounded side by side.
_LARGE_BUCKET_THRESHOLD = 24


def fingerprint_texts(
    texts: list[str], embedding: EditEmbedding = EditEmbedding()
) -> pa.Array:
    """The binary fingerprints of some texts, for use inside a task."""
    samples = embedding.fingerprints(texts)
    return to_binary_array(samples, np.full(len(texts), embedding.walks * _BAND_BYTES))


def fingerprint(
    column: str = "text", embedding: EditEmbedding = EditEmbedding()
) -> Column:
    """The binary fingerprint of a column's whole texts; that of null is the empty text's."""
    return apply_text_kernel(
        lambda texts: fingerprint_texts(decoded(texts), embedding),
        "binary",
        _CHUNK_BYTES,
        column,
    )


def fingerprint_similarity(one: str, other: str) -> Column:
    """The share of equal samples in two columns of fingerprints; unrelated texts have none."""
    places = f"sequence(1, length({one}), {_SAMPLE_BYTES})"
    equal = (
        f"substring({one}, i, {_SAMPLE_BYTES}) = substring({other}, i, {_SAMPLE_BYTES})"
    )
    return expr(f"size(filter({places}, i -> {equal})) / size({places})")


def cluster_by_edit_distance(
    docs: DataFrame, similarity: float = 0.9, embedding: EditEmbedding = EditEmbedding()
) -> DataFrame:
    """The ``component_id`` of each text that has a copy or a near copy, by its ``digest``.

    Texts that agree in a whole band are candidates. They are linked if their exact edit distance,
    in code points, is at most ``1 - similarity`` of the longer one. No link is false. The embedding
    stretches distances quadratically, so texts of length n are nearly always found up to √n edits
    apart, and ever less often beyond that. Bands are read from both ends, so a longer passage that
    is added or removed at one end is found too.
    """
    if not 0 < similarity <= 1:
        raise InputError("the similarity must lie in (0, 1]")
    sketch = apply_text_kernel(
        lambda texts: sketch_texts(decoded(texts), embedding), "binary", _CHUNK_BYTES
    )
    nodes = build_sketch_nodes(docs, struct(sketch.alias("sketch")))
    walks = f"explode(sequence(0, int(length(sketch) / {_BAND_BYTES}) - 1)) AS walk"
    key = f"xxhash64(walk, substring(sketch, walk * {_BAND_BYTES} + 1, {_BAND_BYTES})) AS key"
    postings = nodes.selectExpr("node", "sketch", walks).selectExpr("node", key)
    return cluster_candidates(docs, nodes, postings, partial(_EditMatcher, similarity))


def with_edit_classes(
    docs: DataFrame, similarity: float = 0.9, embedding: EditEmbedding = EditEmbedding()
) -> DataFrame:
    """Add ``component_id``, the smallest id among a row's near copies, and whether it is ``kept``.

    Equal texts are always in one class, null and empty ones too. A null id never names a class.
    """
    return with_cluster_ids(docs, cluster_by_edit_distance(docs, similarity, embedding))


def sketch_texts(
    texts: list[str], embedding: EditEmbedding = EditEmbedding()
) -> pa.Array:
    """Each text's fingerprint, followed by the bands of half as many walks read from its end.

    After a line of k characters is put on top of a text, walks need some k² steps to fall into step
    again. Those that come from the end stay in step until they reach that line.
    """
    from_end = replace(
        embedding, walks=(embedding.walks + 1) // 2, seed=embedding.seed + 1
    )
    backwards = from_end.fingerprints([text[::-1] for text in texts])
    samples = np.hstack([embedding.fingerprints(texts), backwards])
    return to_binary_array(
        samples, np.full(len(texts), samples.shape[1] * _SAMPLE_BYTES)
    )


class _EditMatcher:
    """Finds the pairs of a block that share a band, and verifies their edit distance.

    Texts that share a long passage or padding crowd into the same bands. Lower bounds on the edit
    distance thin such a crowd out, so no pair within the limit is lost.
    """

    def __init__(self, similarity: float, sketches: pa.Array, texts: pa.Array):
        self.bands = flatten_bytes(sketches)[0].view("<u8").reshape(len(sketches), -1)
        self.texts = decoded(texts)
        self.lengths = np.array([len(text) for text in self.texts])
        self.limits = np.floor(np.round((1 - similarity) * self.lengths, 6)).astype(
            np.int64
        )
        self.last_link = None

    @cached_property
    def symbols(self) -> list[np.ndarray]:
        return [symbols_of(text) for text in self.texts]

    def likely(self, one: int, others: np.ndarray) -> np.ndarray:
        others = others[(self.bands[others] == self.bands[one]).any(axis=1)]
        others = others[
            abs(self.lengths[others] - self.lengths[one]) <= self._limit(one, others)
        ]
        # In a group of near copies the first link connects a text to all the rest.
        if len(others) < _LARGE_BUCKET_THRESHOLD or self.verify(one, others[0]):
            return others
        # Unrelated prose takes more than one edit for every two characters.
        depth = 2 * int(self._limit(one, others).max()) + 1
        for way in (1, -1):
            if len(others) >= _LARGE_BUCKET_THRESHOLD:
                crowd = [self.symbols[other][::way] for other in others]
                bounds = edit_distance_lower_bounds(
                    self.symbols[one][::way], crowd, depth
                )
                others = others[bounds <= self._limit(one, others)]
        return others

    def verify(self, one: int, other: int) -> bool:
        if self.last_link == (one, other):
            return True
        is_link = is_within_edit_distance(
            self.texts[one], self.texts[other], int(self._limit(one, other))
        )
        if is_link:
            self.last_link = (one, other)
        return is_link

    def _limit(self, one: int, others: np.ndarray | int) -> np.ndarray:
        return np.maximum(self.limits[one], self.limits[others])
