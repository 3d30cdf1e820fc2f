"""Exact substring deduplication across documents, using a corpus-wide suffix array.

The suffix array is built in buckets. Suffixes with the same first ``window`` bytes share an
anchor, so partitioning segments by anchor sends them to the same task, which orders them with
deep-shallow sorting. In each run of identical windows, those outside the document with the lowest
id are duplicates. Hashes are only used for partitioning; removal is based on byte comparison.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, length, lit

from vigilmesh.errors import InputError
from vigilmesh.llm.arrays import (
    split_batches,
    flatten_bytes,
    mix64,
    slice_by_size,
    concat_ranges,
    find_runs,
    preaggregate_counts,
    slice_texts_by_size,
    value_counts,
)
from vigilmesh.llm.corpus import (
    limit_arrow_batch_size,
    restore_columns,
    stash_columns,
    text_bytes,
    text_digest,
)
from vigilmesh.llm.segments import ANCHOR_BYTES, Segments, split_into_segments
from vigilmesh.llm.suffix_sort import sort_suffixes
from vigilmesh.operators.lookups import lookup_join
from vigilmesh.operators.ordering import with_position
from vigilmesh.session import TuningThreshold, checkpoint

# Target number of suffixes per bucket.
SUFFIXES_PER_BUCKET = TuningThreshold("spark.vigilmesh.llm.bucketSuffixes", 4_000_000)

_CHUNK_BYTES = 2 << 20
_WINDOWS_PER_SEGMENT = 1 << 18
_SORT_BATCH_SIZE = 1 << 17
# An anchor is hot if it would fill this fraction of a bucket. Hot anchors are detected by sampling;
# missing one causes skew but does not affect correctness.
_HOT_ANCHOR_FRACTION = 0.25
_HOT_SAMPLED_WINDOWS = 20_000
_MAX_HOT_ANCHORS = 1 << 20
# Spacing of the ``origin`` offsets that distinguish different texts with the same doc_id.
_TEXT_OFFSET_STRIDE = 1 << 32
# Above this bucket count, a chunk's per-bucket payloads are too small to be worth compressing.
_MAX_BUCKETS_TO_COMPRESS = 2048


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every span of ``window`` bytes that also occurs in a document with a lower id.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal spans, as byte offsets) and
    ``kept_bytes``, which is binary because a span boundary may split a multi-byte character.
    Matches are computed on the original input and never cross document boundaries. Rows with the
    same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Null text is treated as empty.
    """
    if window < ANCHOR_BYTES:
        raise InputError(f"the window must have at least {ANCHOR_BYTES} bytes")
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = _with_text_offsets(
        stash_columns(docs, col("doc_id").cast("long"), text_bytes())
    )
    repeats_df = _find_repeated_ranges(_split_into_segments(texts_df, window), window)
    joined_df = lookup_join(
        texts_df,
        checkpoint(_merge_span_boundaries(repeats_df)),
        ["doc_id", "origin"],
        "left",
    )

    starts_sql = "filter(edges, (edge, i) -> i % 2 = 0)"
    spans_sql = f"transform({starts_sql}, (edge, i) -> struct(edge AS start, edges[2 * i + 1] AS end))"
    output_columns = {
        "n_bytes": length("text").cast("long"),
        "n_removed": expr(
            f"aggregate({spans_sql}, 0L, (n, span) -> n + span.end - span.start)"
        ),
        "removed_spans": expr(spans_sql),
        "kept_bytes": arrow_udf(_remove_spans, "binary")("text", "edges"),
    }
    return restore_columns(
        joined_df.withColumn("edges", expr("coalesce(edges, array())")),
        docs,
        output_columns,
    )


def _with_text_offsets(df: DataFrame) -> DataFrame:
    """Add ``origin``, each text's base byte offset, which is 0 unless its id has multiple texts."""
    duplicate_ids_df = checkpoint(
        df.groupBy("doc_id").count().where("count > 1").dropna()
    )
    if not duplicate_ids_df.count():
        return df.withColumn("origin", lit(0).cast("long"))
    hashed_df = df.withColumn("digest", text_digest())
    variants_df = lookup_join(
        hashed_df.select("doc_id", "digest"), duplicate_ids_df, ["doc_id"], "semi"
    )
    offsets_df = with_position(
        variants_df.distinct(), ["digest"], ["doc_id"]
    ).selectExpr("doc_id", "digest", f"position * {_TEXT_OFFSET_STRIDE} AS origin")
    joined_df = lookup_join(
        hashed_df, checkpoint(offsets_df), ["doc_id", "digest"], "left"
    )
    return joined_df.fillna({"origin": 0})


def _split_into_segments(df: DataFrame, window: int) -> DataFrame:
    """Split long texts into overlapping segments so that each window is in exactly one segment."""
    offsets_sql = f"explode(sequence(0, length(text) - {window}, {_WINDOWS_PER_SEGMENT})) AS offset"
    segment_sql = (
        f"substring(text, offset + 1, {_WINDOWS_PER_SEGMENT + window - 1}) AS text"
    )
    eligible_df = df.where(f"doc_id IS NOT NULL AND length(text) >= {window}")
    return eligible_df.selectExpr("*", offsets_sql).selectExpr(
        "doc_id", "origin + offset AS origin", segment_sql
    )


def _find_repeated_ranges(texts_df: DataFrame, window: int) -> DataFrame:
    """Return the ``start`` and ``end`` offsets of each run of windows seen in earlier documents."""
    bucket_capacity = SUFFIXES_PER_BUCKET.of(texts_df.sparkSession)
    n_buckets = (
        texts_df.selectExpr("sum(length(text))").first()[0] or 0
    ) // bucket_capacity + 1
    partition_fn = partial(
        _partition_segments,
        window,
        _find_hot_anchors(texts_df, window, bucket_capacity),
        n_buckets,
    )
    packed_df = texts_df.mapInArrow(
        partition_fn, "bucket long, places binary, text binary"
    )

    def find_repeats(bucket: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(_find_repeats_in_bucket(bucket, window, n_buckets))

    packed_df = packed_df.withColumn("bucket", col("bucket").cast("int"))
    buckets = packed_df.repartitionById(n_buckets, "bucket").groupBy("bucket")
    return buckets.applyInArrow(find_repeats, "doc_id long, start long, end long")


def _find_hot_anchors(
    texts_df: DataFrame, window: int, bucket_capacity: int
) -> np.ndarray:
    sample_fraction = min(
        _HOT_SAMPLED_WINDOWS / (_HOT_ANCHOR_FRACTION * bucket_capacity), 1.0
    )

    def count_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in split_batches(batches):
            segments, anchors = split_into_segments(
                chunk, window, np.empty(0, np.uint64)
            )
            anchors, counts = value_counts(np.repeat(anchors, segments.n_windows))
            yield pa.table({"anchor": anchors.view(np.int64), "n": counts})

    sample_df = texts_df.sample(sample_fraction, seed=0)
    partial_counts_df = sample_df.mapInArrow(
        lambda batches: preaggregate_counts(count_anchors(batches)),
        "anchor long, n long",
    )
    totals_df = partial_counts_df.groupBy("anchor").agg(F.sum("n").alias("n"))
    hot_anchors_df = totals_df.where(
        col("n") > _HOT_ANCHOR_FRACTION * bucket_capacity * sample_fraction
    )
    top_anchors = hot_anchors_df.orderBy(desc("n")).limit(_MAX_HOT_ANCHORS).toArrow()
    return np.sort(top_anchors["anchor"].to_numpy().view(np.uint64))


def _partition_segments(
    window: int,
    hot_anchors: np.ndarray,
    n_buckets: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk's segments by bucket, omitting the text of duplicates in later documents."""
    compress = n_buckets <= _MAX_BUCKETS_TO_COMPRESS
    for chunk in split_batches(batches, _CHUNK_BYTES):
        parts, keys = zip(
            *(
                split_into_segments(docs, window, hot_anchors)
                for docs in split_batches([chunk])
            )
        )
        segments = Segments.concat(parts)
        buckets = mix64(np.concatenate(keys)).view(np.int64) % n_buckets
        text_codes = segments.text.dictionary_encode().indices.to_numpy()
        min_doc_ids = np.full(len(text_codes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, text_codes, segments.doc_id)
        is_duplicate = segments.doc_id > min_doc_ids[text_codes]

        original_indices = np.flatnonzero(~is_duplicate)
        original_indices = original_indices[
            np.argsort(buckets[original_indices], kind="stable")
        ]
        run_starts, run_lengths = find_runs(buckets[original_indices])
        packed = segments.take(original_indices).pack(run_lengths, compress)
        yield pa.record_batch(
            {"bucket": buckets[original_indices[run_starts]], **packed}
        )
        if is_duplicate.any():
            duplicates = segments.take(np.flatnonzero(is_duplicate))._replace(text=None)
            arbitrary_bucket = mix64(duplicates.doc_id[:1]).view(np.int64) % n_buckets
            packed = duplicates.pack(is_duplicate.sum(keepdims=True), compress)
            yield pa.record_batch({"bucket": arbitrary_bucket, **packed})


def _find_repeats_in_bucket(
    bucket: pa.Table, window: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    compressed = n_buckets <= _MAX_BUCKETS_TO_COMPRESS
    duplicates = Segments.unpack(
        bucket.filter(bucket["text"].is_null()), window, compressed
    )
    yield _to_byte_ranges(duplicates, window)
    segments = Segments.unpack(bucket.drop_null(), window, compressed)
    if not len(segments.text):
        return
    anchors = segments.anchors(window)
    order = np.argsort(anchors)
    run_starts, run_lengths = find_runs(anchors[order])
    # Skip anchors found in only one document, since their suffixes cannot match another document.
    doc_ids = segments.doc_id[order]
    is_shared = np.minimum.reduceat(doc_ids, run_starts) < np.maximum.reduceat(
        doc_ids, run_starts
    )
    n_suffixes = np.add.reduceat(segments.n_windows[order], run_starts)[is_shared]
    run_starts = run_starts[is_shared]
    run_lengths = run_lengths[is_shared]
    for batch_slice in slice_by_size(n_suffixes, _SORT_BATCH_SIZE):
        candidates = segments.take(
            order[concat_ranges(run_starts[batch_slice], run_lengths[batch_slice])]
        )
        yield _to_byte_ranges(
            _find_duplicate_windows(candidates, n_suffixes[batch_slice], window), window
        )


def _find_duplicate_windows(
    segments: Segments, n_suffixes: np.ndarray, window: int
) -> Segments:
    """Sort each anchor's suffixes and return the windows that occur in an earlier document."""
    data, offsets = flatten_bytes(segments.text)
    window_starts = concat_ranges(offsets[:-1], segments.n_windows)
    suffixes, is_group_start = sort_suffixes(data, window_starts, n_suffixes, window)
    doc_ids = np.repeat(segments.doc_id, np.diff(offsets))[suffixes]
    group_starts = np.flatnonzero(is_group_start)
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_starts),
        np.diff(group_starts, append=len(doc_ids)),
    )

    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes[doc_ids > min_doc_ids]] = True
    run_starts, run_lengths = find_runs(is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    segment_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    text_offsets = (
        segments.start[segment_indices] + run_starts - offsets[segment_indices]
    )
    return Segments(segments.doc_id[segment_indices], text_offsets, run_lengths, None)


def _to_byte_ranges(repeats: Segments, window: int) -> pa.RecordBatch:
    end = repeats.start + repeats.n_windows + window - 1
    return pa.record_batch(
        {"doc_id": repeats.doc_id, "start": repeats.start, "end": end}
    )


def _merge_span_boundaries(repeats_df: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges into alternating start and end offsets.

    Each window belongs to at most one range, so ordering by start also orders by end.
    """
    over_clause = "OVER (PARTITION BY doc_id, origin ORDER BY start)"
    boundaries_df = repeats_df.withColumn(
        "origin", expr(f"start - start % {_TEXT_OFFSET_STRIDE}")
    ).selectExpr(
        "doc_id",
        "origin",
        f"IF(lag(end) {over_clause} >= start, NULL, start - origin) AS opens",
        f"IF(lead(start) {over_clause} <= end, NULL, end - origin) AS closes",
    )
    sorted_boundaries = expr(
        "sort_array(concat(collect_list(opens), collect_list(closes))) AS edges"
    )
    return (
        boundaries_df.dropna("all", subset=["opens", "closes"])
        .groupBy("doc_id", "origin")
        .agg(sorted_boundaries)
    )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    def remove_from_text(text: bytes, boundaries: list[int]) -> bytes:
        keep_bounds = [0, *boundaries, len(text)]
        return b"".join(
            text[start:end] for start, end in zip(keep_bounds[::2], keep_bounds[1::2])
        )

    for texts, boundaries in batches:
        for rows in slice_texts_by_size(texts):
            yield pa.array(
                map(
                    remove_from_text,
                    texts[rows].to_pylist(),
                    boundaries[rows].to_pylist(),
                ),
                pa.binary(),
            )
