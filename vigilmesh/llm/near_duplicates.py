"""Near-duplicate detection using bottom-k MinHash sketches of word shingles.

All shingles are hashed with a single hash function, and each text's sketch holds its k smallest
hashes. An inverted index on those hashes groups texts with overlapping sketches. Jaccard similarity
is estimated from the k smallest hashes in the union of two sketches, and candidate pairs that pass
this filter are verified against their full shingle sets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from vigilmesh.errors import InputError
from vigilmesh.llm.arrays import (
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    slice_texts_by_size,
    hash_windows,
    hash_words,
)
from vigilmesh.llm.corpus import limit_arrow_batch_size, apply_text_kernel
from vigilmesh.llm.linking import (
    cluster_candidates,
    keep_one_per_cluster,
    build_sketch_nodes,
    with_cluster_ids,
)
from vigilmesh.operators.lookups import lookup_join
from vigilmesh.session import TASK_ROWS, checkpoint

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_EMPTY_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash parameters. ``miss_rate`` bounds the false negative rate at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise InputError(
                "the threshold must lie in (0, 1], and shingles need a word"
            )
        if self.least_shared < 1:
            raise InputError("the sketch is too small for this threshold and miss rate")

    @property
    def least_shared(self) -> int:
        """Minimum number of shared hashes in a full union sketch for a pair to be verified."""
        size, prob = self.sketch_size, self.threshold
        binomial_cdf = accumulate(
            math.comb(size, shared) * prob**shared * (1 - prob) ** (size - shared)
            for shared in range(size)
        )
        return sum(tail <= self.miss_rate for tail in binomial_cdf)


def near_duplicate_classes(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ID in the row's cluster) and ``kept``.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than one
    shingle gets a single shingle of all its words. Null texts and texts without words have no
    shingles and match nothing. The similarity threshold is inclusive. Matching depends only on the
    text, so duplicate rows get identical results. Null IDs are ignored when choosing a cluster ID.
    """
    nodes, clusters = _find_clusters(docs, settings)
    text_info = lookup_join(
        nodes.select("digest", "n_shingles"), clusters, ["digest"], "left"
    )
    return with_cluster_ids(docs, checkpoint(text_info), n_shingles=col("n_shingles"))


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row with the smallest ID per cluster, plus all rows without words."""
    _, clusters = _find_clusters(docs, settings)
    return keep_one_per_cluster(docs, clusters)


def _find_clusters(
    docs: DataFrame, settings: MinHashSettings
) -> tuple[DataFrame, DataFrame]:
    limit_arrow_batch_size(docs.sparkSession)
    signature = apply_text_kernel(
        partial(_compute_sketches, settings), "n_shingles long, sketch array<long>"
    )
    nodes = build_sketch_nodes(docs, signature)
    non_empty = nodes.where("n_shingles > 0")
    matcher_factory = partial(_JaccardMatcher, settings, settings.least_shared)
    return nodes, cluster_candidates(
        docs, non_empty, _build_postings(non_empty, settings), matcher_factory
    )


def _build_postings(nodes: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Build the inverted index, pruning entries that cannot be a pair's rarest shared hash.

    This is prefix filtering: two sketches that share n hashes still share one after each drops its
    n - 1 most frequent. Boilerplate therefore produces no posting lists, except among texts that
    are mostly boilerplate.
    """
    postings = nodes.selectExpr(
        "node", "size(sketch) AS size", "explode(sketch) AS key"
    )
    key_counts = checkpoint(postings.groupBy("key").count().where("count > 1"))
    # To avoid skew, the few hot keys get their counts by lookup join and the rest by shuffle join.
    hot_keys = checkpoint(
        key_counts.where(col("count") > TASK_ROWS.of(nodes.sparkSession))
    )
    tagged = lookup_join(postings, hot_keys, ["key"], "left")
    cold_rows = (
        tagged.where("count IS NULL")
        .drop("count")
        .join(key_counts.hint("merge"), "key")
    )
    rank = expr("row_number() OVER (PARTITION BY node ORDER BY count DESC, key)")
    ranked = cold_rows.unionByName(tagged.where("count IS NOT NULL")).withColumn(
        "place", rank
    )
    rarest = ranked.where(
        f"place * {settings.sketch_size} >= size * {settings.least_shared}"
    )
    return checkpoint(rarest.select("key", "node"))


def _hash_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    data, offsets = flatten_bytes(texts)
    in_word = _IS_WORD_BYTE.take(data)
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = _LOWERCASE_TABLE.take(data[in_word])
    word_hashes = hash_words(
        word_bytes,
        np.diff(np.flatnonzero(is_word_start[in_word]), append=len(word_bytes)),
    )

    word_counts = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    padded_sizes = np.maximum(word_counts, shingle_size)
    starts = sizes_to_offsets(padded_sizes)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    shingles = hash_windows(padded, shingle_size).view(np.int64)

    shingle_sets = []
    for start, size in zip(
        starts, np.where(word_counts > 0, padded_sizes - shingle_size + 1, 0)
    ):
        ordered = np.sort(shingles[start : start + size])
        shingle_sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return shingle_sets


def _compute_sketches(settings: MinHashSettings, texts: pa.Array) -> pa.Array:
    shingle_sets = _hash_shingles(texts, settings.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bottom_k = np.concatenate(
        [shingles[: settings.sketch_size] for shingles in shingle_sets]
    )
    sketches = to_list_array(bottom_k, np.minimum(sizes, settings.sketch_size))
    return pa.StructArray.from_arrays(
        [pa.array(sizes), sketches], ["n_shingles", "sketch"]
    )


class _JaccardMatcher:
    """Filters a block's pairs by estimated Jaccard similarity, then verifies them exactly."""

    def __init__(
        self,
        settings: MinHashSettings,
        min_shared: int,
        sketches: pa.Array,
        texts: pa.Array,
    ):
        self.settings = settings
        self.least_shared = min_shared
        self.texts = texts
        self.threshold = Fraction(settings.threshold).limit_denominator()
        self.sets = [
            shingles
            for rows in slice_texts_by_size(texts)
            for shingles in _hash_shingles(texts[rows], settings.shingle_words)
        ]
        self.sizes = np.array([len(shingles) for shingles in self.sets])
        self.sketches = np.full((len(texts), settings.sketch_size), _EMPTY_SENTINEL)
        self.sketches[np.arange(settings.sketch_size) < self.sizes[:, None]] = (
            sketches.flatten()
        )

    def likely(self, index: int, candidates: np.ndarray) -> np.ndarray:
        size = self.sizes[index]
        sizes = self.sizes[candidates]
        k = self.settings.sketch_size
        candidates = candidates[
            self._reaches(np.minimum(size, sizes), np.maximum(size, sizes))
        ]
        sketch = self.sketches[index, :size]
        candidate_sketches = self.sketches[candidates]
        rank_in_sketch = np.searchsorted(sketch, candidate_sketches)
        is_shared = sketch.take(rank_in_sketch, mode="clip") == candidate_sketches
        rank_in_union = (
            rank_in_sketch + np.arange(k) - (np.cumsum(is_shared, axis=1) - is_shared)
        )
        n_shared = (is_shared & (rank_in_union < k)).sum(axis=1)
        union_size = np.minimum(
            size + self.sizes[candidates] - is_shared.sum(axis=1), k
        )
        return candidates[n_shared * k >= union_size * self.least_shared]

    def verify(self, index: int, candidate: int) -> bool:
        left = self.sets[index]
        right = self.sets[candidate]
        n_shared = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        if not self._reaches(n_shared, len(left) + len(right) - n_shared):
            return False
        # Hashes reject quickly but can collide, so confirm the match on the actual shingles.
        left = self._shingles(index)
        right = self._shingles(candidate)
        n_shared = len(left & right)
        return self._reaches(n_shared, len(left) + len(right) - n_shared)

    def _reaches(self, n_shared, union_size):
        return (
            n_shared * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def _shingles(self, index: int) -> set[tuple[bytes, ...]]:
        words = self.texts[index].as_py().lower().split()
        shifted = (words[shift:] for shift in range(self.settings.shingle_words))
        return set(zip(*shifted)) or {tuple(words)}
