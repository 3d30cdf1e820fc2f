"""Distributed perplexity scoring with an n-gram model too large to fit on one machine.

The model is sharded by n-gram hash, and the texts are partitioned into blocks. Each block requests
each of its distinct n-grams once from the owning shard, so a frequent n-gram costs one lookup per
block rather than one per occurrence. The responses are joined back to the block, where the weights
are summed per text.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, length

from vigilmesh.llm.arrays import (
    split_batches,
    mix64,
    sizes_to_offsets,
    slice_by_size,
    find_runs,
    value_counts,
)
from vigilmesh.llm.corpus import text_bytes, text_digest
from vigilmesh.llm.kneser_ney import NgramModel, ngram_suffixes, extract_longest_ngrams
from vigilmesh.session import TASK_ROWS, TuningThreshold, checkpoint

# Target bytes of text per block. Model lookups are deduplicated within a block.
BLOCK_BYTES = TuningThreshold("spark.vigilmesh.llm.scoringBlockBytes", 24 * 1024 * 1024)

_MIN_SHARDS = 8
# Shards are replicated in proportion to the block count, which bounds the requests per task.
_BLOCKS_PER_REPLICA = 128
_CHUNK_BYTES = 1 << 20
_MAX_SEEN_TEXTS = 200_000


def compute_perplexities(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return per-byte ``perplexity``, including end-of-text, for each distinct text ``digest``."""
    spark, order = docs.sparkSession, model.order
    total_bytes = docs.select(F.sum(length(text_bytes()) + order)).first()[0] or 0
    n_blocks = max(
        total_bytes // BLOCK_BYTES.of(spark) + 1, spark.sparkContext.defaultParallelism
    )
    n_shards = model.weights.count() // TASK_ROWS.of(spark) + _MIN_SHARDS
    n_replicas = n_blocks * _MIN_SHARDS // (n_shards * _BLOCKS_PER_REPLICA) + 1

    def build_requests(block: pa.Table) -> pa.Table:
        ngrams = _distinct_ngrams(block, order)
        rows_by_shard = _group_by_shard(ngrams, n_shards)
        block_ids = pa.repeat(block["block"][0], len(rows_by_shard))
        packed = [_pack_ngrams(ngrams[rows]) for rows in rows_by_shard.values()]
        return pa.table(
            {"shard": list(rows_by_shard), "asker": block_ids, "grams": packed}
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        weights = pa.array(_sum_ngram_weights(block, responses, order))
        return block.select(["digest", "size"]).append_column("weight", weights)

    blocks = (
        docs.select(text_digest(), text_bytes())
        .mapInArrow(_compress_distinct_texts, "digest binary, size long, text binary")
        .withColumn("block", expr(f"int(pmod(xxhash64(digest), {n_blocks}))"))
        .repartitionById(n_blocks, "block")
        .dropDuplicates(["block", "digest"])
        .groupBy("block")
    )
    requests = blocks.applyInArrow(
        build_requests, "shard long, asker int, grams binary"
    )
    shard_udf = arrow_udf(
        lambda ngrams: pa.array(_assign_shards(ngrams.to_numpy(), n_shards)), "long"
    )
    shards = model.weights.withColumns(
        {
            "shard": shard_udf("gram"),
            "replica": expr(f"explode(sequence(0, {n_replicas - 1}))"),
        }
    )

    def group_by_replica(df: DataFrame):
        keys = ["shard", "replica"]
        return df.repartition(2 * n_shards * n_replicas, *keys).groupBy(*keys)

    responses = (
        group_by_replica(requests.withColumn("replica", col("asker") % n_replicas))
        .cogroup(group_by_replica(shards))
        .applyInArrow(_lookup_ngram_weights, "asker int, grams binary, weights binary")
    )
    cogrouped = blocks.cogroup(
        responses.repartitionById(n_blocks, "asker").groupBy("asker")
    )
    perplexity = (
        f"exp({-model.unseen_log_probability}D - weight / (size + 1)) AS perplexity"
    )
    totals = cogrouped.applyInArrow(
        score_block, "digest binary, size long, weight double"
    )
    return checkpoint(totals.selectExpr("digest", perplexity))


def _compress_distinct_texts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a task's texts (best effort) and compress them with Zstandard.

    The output is about a third smaller than with Spark's default codec.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    seen = set()
    for chunk in split_batches(batches):
        rows = zip(chunk["digest"].to_pylist(), chunk["text"].to_pylist())
        texts = {digest: text for digest, text in rows if digest not in seen}
        if len(seen) < _MAX_SEEN_TEXTS:
            seen.update(texts)
        if texts:
            sizes = map(len, texts.values())
            compressed = map(compressor.compress, texts.values())
            yield pa.record_batch(
                [[*texts], [*sizes], [*compressed]], ["digest", "size", "text"]
            )


def _iter_block_ngrams(
    block: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for rows in slice_by_size(block["size"].to_numpy() + order, _CHUNK_BYTES):
        yield extract_longest_ngrams(
            list(map(decompress, block["text"][rows].to_pylist())), order
        )


def _distinct_ngrams(block: pa.Table, order: int) -> np.ndarray:
    longest = np.empty(0, np.int64)
    for ngrams, _ in _iter_block_ngrams(block, order):
        longest, _ = value_counts(np.concatenate([longest, ngrams]))
    return np.concatenate(
        [value_counts(ngrams)[0] for ngrams in ngram_suffixes(longest, order)]
    )


def _assign_shards(ngrams: np.ndarray, n_shards: int) -> np.ndarray:
    return mix64(ngrams).view(np.int64) % n_shards


def _group_by_shard(ngrams: np.ndarray, n_shards: int) -> dict[int, np.ndarray]:
    shards = _assign_shards(ngrams, n_shards)
    sort_order = np.argsort(shards, kind="stable")
    starts, _ = find_runs(shards[sort_order])
    return dict(
        zip(shards[sort_order[starts]].tolist(), np.split(sort_order, starts[1:]))
    )


def _pack_ngrams(sorted_ngrams: np.ndarray) -> bytes:
    deltas = np.diff(sorted_ngrams, prepend=0)
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack_ngrams(packed: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.cumsum(byte_planes.T.copy().view(np.int64))


def _lookup_ngram_weights(requests: pa.Table, shard: pa.Table) -> pa.Table:
    """Hash-join each block's n-grams to one shard of the model."""
    ngram_index = pd.Index(shard["gram"].to_numpy())
    weights = shard["weight"].to_numpy().astype("<f4")
    matched_ngrams, matched_weights = [], []
    for ngrams in map(_unpack_ngrams, requests["grams"]):
        rows = ngram_index.get_indexer(ngrams)
        matched_ngrams.append(_pack_ngrams(ngrams[rows >= 0]))
        matched_weights.append(weights[rows[rows >= 0]].tobytes())
    columns = [
        pa.array(values, pa.binary()) for values in (matched_ngrams, matched_weights)
    ]
    return pa.table([requests["asker"], *columns], ["asker", "grams", "weights"])


def _sum_ngram_weights(block: pa.Table, responses: pa.Table, order: int) -> np.ndarray:
    ngram_index = pd.Index(
        np.concatenate([_unpack_ngrams(packed) for packed in responses["grams"]])
    )
    # Unknown n-grams get index -1, which selects the appended weight of 0.
    weights = np.append(
        np.frombuffer(b"".join(responses["weights"].to_pylist()), "<f4"), 0.0
    )
    totals = []
    for ngrams, sizes in _iter_block_ngrams(block, order):
        codes, distinct = pd.factorize(ngrams)
        summed = sum(
            weights[ngram_index.get_indexer(suffix)]
            for suffix in ngram_suffixes(distinct, order)
        )
        totals.append(np.add.reduceat(summed[codes], sizes_to_offsets(sizes)[:-1]))
    return np.concatenate(totals)
