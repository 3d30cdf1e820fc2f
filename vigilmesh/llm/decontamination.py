"""Detect benchmark items in documents, even when their numbers, names or units were changed.

Items and documents are split into sliding token windows, both verbatim and as templates with typed
placeholders, and the windows are joined on their hashes. Matches that place an item at the same
offset in a document form an alignment. An alignment counts only if it fills the item's slots
consistently: equal values stay equal, and distinct names stay distinct.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, size

from vigilmesh.errors import InputError
from vigilmesh.functions.sql import aliased_columns
from vigilmesh.llm.arrays import split_batches, decoded, to_list_array, hash_windows
from vigilmesh.llm.corpus import (
    limit_arrow_batch_size,
    join_on_digest,
    restore_columns,
    text_bytes,
    text_digest,
)
from vigilmesh.llm.templates import NAME, WORD, Canonicaliser, Tokens
from vigilmesh.operators.lookups import lookup_join
from vigilmesh.session import checkpoint

_WINDOW_SCHEMA = (
    "digest binary, is_template boolean, hash long, position long, n_tokens long, "
    "kinds array<byte>, fillers array<long>"
)
_BLOOM_WORDS_PER_WINDOW = 4
# Cap the Bloom filter at 32 MB. Saturation only lets more false positives through to the join.
_MAX_BLOOM_WORDS = 1 << 22


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds for detecting benchmark contamination.

    An item has leaked if matching windows cover ``min_tokens`` of its tokens, or all of a shorter
    item. An item shorter than ``window`` is treated as a single window. Items with fewer than
    ``min_item_tokens`` tokens and windows with fewer than ``min_words`` non-placeholder tokens are
    ignored, because they occur in clean text by chance.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_words: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_tokens <= self.window:
            raise InputError("min_item_tokens must lie between 1 and the window")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Flag documents that contain items from ``benchmark`` (``item_id``, ``text``).

    Adds ``contaminated``, the sorted ``item_ids``, the maximum ``coverage`` of any item, and
    ``reparameterised``: whether an item's slots were filled with different values. Null and empty
    texts never match on either side. An item with a null id still flags the document but is
    omitted from ``item_ids``.
    """
    joined_df = join_on_digest(
        docs, _find_contaminated_texts(docs, benchmark, settings)
    )
    results = {
        "contaminated": expr("coverage IS NOT NULL"),
        "item_ids": expr("coalesce(item_ids, array())"),
        "coverage": expr("coalesce(coverage, 0D)"),
        "reparameterised": expr("coalesce(reparameterised, false)"),
    }
    return restore_columns(joined_df, docs, results)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the rest unchanged."""
    joined_df = join_on_digest(
        docs,
        _find_contaminated_texts(docs, benchmark, settings).select(
            "digest", "coverage"
        ),
    )
    return restore_columns(joined_df.where("coverage IS NULL"), docs, {})


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Return one row per distinct contaminated text."""
    alignments = _find_consistent_alignments(
        _find_matching_windows(docs, benchmark, settings)
    )
    coverage_df = alignments.groupBy("digest", "item", "is_template", "n_tokens").agg(
        *aliased_columns(
            covered="size(array_distinct(flatten(collect_set(places))))",
            changed="any(changed)",
        )
    )
    leaked_df = coverage_df.where(f"covered >= least({settings.min_tokens}, n_tokens)")
    item_ids_df = checkpoint(
        benchmark.groupBy(text_digest().alias("item")).agg(
            collect_set("item_id").alias("ids")
        )
    )
    summary_aggs = aliased_columns(
        item_ids="sort_array(array_distinct(flatten(collect_set(ids))))",
        coverage="max(covered / n_tokens)",
        reparameterised="any(changed)",
    )
    return checkpoint(
        lookup_join(leaked_df, item_ids_df, ["item"])
        .groupBy("digest")
        .agg(*summary_aggs)
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    canonicaliser = Canonicaliser()
    all_widths = range(settings.min_item_tokens, settings.window + 1)
    item_windows = checkpoint(
        _extract_windows(benchmark.select("text").distinct(), canonicaliser, all_widths)
        .where(f"size(kinds) = least({settings.window}, n_tokens)")
        .where(f"size(filter(kinds, kind -> kind = {WORD})) >= {settings.min_words}")
        .withColumnsRenamed(
            {"digest": "item", "position": "place", "fillers": "originals"}
        )
    )
    counts_by_width = dict(item_windows.groupBy(size("kinds")).count().collect())
    bloom_filter = _build_bloom_filter(item_windows, sum(counts_by_width.values()))
    doc_windows = _extract_windows(
        docs, canonicaliser, sorted(counts_by_width), bloom_filter
    ).drop("n_tokens", "kinds")
    return lookup_join(checkpoint(doc_windows), item_windows, ["hash", "is_template"])


def _find_consistent_alignments(matches: DataFrame) -> DataFrame:
    """Return the item token positions (``places``) covered by each slot-consistent alignment."""
    keys = ["digest", "item", "is_template", "n_tokens"]
    token = "struct(place + i AS place, kind, originals[i] AS original, fillers[i] AS filler)"
    tokens = f"explode(transform(kinds, (kind, i) -> {token})) AS t"
    exploded_df = matches.selectExpr(*keys, "position - place AS shift", tokens)
    alignments = exploded_df.groupBy(*keys, "shift").agg(
        collect_set("t").alias("tokens")
    )

    def count_distinct(fields: str, condition: str) -> str:
        filtered = f"filter(tokens, t -> t.kind {condition})"
        return f"size(array_distinct(transform({filtered}, t -> struct(t.kind, {fields}))))"

    is_slot, is_name = f"!= {WORD}", f"= {NAME}"
    slots_consistent = f"{count_distinct('t.original', is_slot)} = {count_distinct('t.original, t.filler', is_slot)}"
    names_distinct = f"{count_distinct('t.original', is_name)} = {count_distinct('t.filler', is_name)}"
    return alignments.where(f"{slots_consistent} AND {names_distinct}").selectExpr(
        *keys,
        "sort_array(tokens.place) AS places",
        "exists(tokens, t -> t.original != t.filler) AS changed",
    )


def _build_bloom_filter(item_windows: DataFrame, n_windows: int) -> Broadcast:
    """Broadcast a Bloom filter of item windows to prune most non-matches before emitting rows."""
    n_words = min(
        1 << (_BLOOM_WORDS_PER_WINDOW * n_windows).bit_length(), _MAX_BLOOM_WORDS
    )
    bits = "bit_or(shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63)))"
    words_df = item_windows.groupBy(expr(f"shiftright(hash, 12) & {n_words - 1}")).agg(
        expr(bits)
    )
    indexes, values = words_df.toArrow().columns
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[indexes.to_numpy()] = values.to_numpy()
    return item_windows.sparkSession.sparkContext.broadcast(bloom_filter)


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = bloom_filter.take(hashes >> 12 & len(bloom_filter) - 1)
    return np.flatnonzero(words >> (hashes & 63) & words >> (hashes >> 6 & 63) & 1)


def _extract_windows(
    texts: DataFrame,
    canonicaliser: Canonicaliser,
    widths: Sequence[int],
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    def build_window_batch(
        tokens: Tokens, width: int, digests: pa.Array, is_template: bool
    ):
        hashes = hash_windows(tokens.symbols(), width).view(np.int64)
        starts = (
            np.arange(len(hashes))
            if bloom_filter is None
            else _probe_bloom_filter(bloom_filter.value, hashes)
        )
        rows = np.searchsorted(tokens.offsets, starts, side="right") - 1
        within_text = starts + width <= tokens.offsets[rows + 1]
        starts = starts[within_text]
        rows = rows[within_text]
        token_indexes = (starts[:, None] + np.arange(width)).ravel()
        sizes = np.full(len(starts), width)
        return pa.record_batch(
            {
                "digest": digests.take(rows),
                "is_template": np.full(len(starts), is_template),
                "hash": hashes[starts],
                "position": starts - tokens.offsets[rows],
                "n_tokens": np.diff(tokens.offsets)[rows],
                "kinds": to_list_array(tokens.kinds[token_indexes], sizes),
                "fillers": to_list_array(
                    tokens.values[token_indexes].view(np.int64), sizes
                ),
            }
        )

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            literal_tokens, template_tokens = canonicaliser.views(
                decoded(chunk["text"])
            )
            for width in widths:
                yield build_window_batch(literal_tokens, width, chunk["digest"], False)
                yield build_window_batch(template_tokens, width, chunk["digest"], True)

    return texts.select(text_digest(), text_bytes()).mapInArrow(
        generate_windows, _WINDOW_SCHEMA
    )
