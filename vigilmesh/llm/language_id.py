"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
stored bit-sliced: a slot holds one bit per language, so the AND of an n-gram's slots is a bitmask
of all languages that contain it. A text is assigned the language with the most hits, after
correcting for each filter's false positive rate.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, broadcast, col, desc, explode, expr

from vigilmesh.errors import InputError
from vigilmesh.llm.arrays import (
    CODE_POINT_TABLE_SIZE,
    split_batches,
    to_code_points,
    decoded,
    mix64,
    sizes_to_offsets,
    pack_ngrams,
    preaggregate_counts,
    value_counts,
)
from vigilmesh.llm.corpus import (
    limit_arrow_batch_size,
    apply_text_kernel,
    restore_columns,
    stash_columns,
    text_bytes,
    with_struct_fields,
)
from vigilmesh.session import checkpoint, create_local_dataframe

UNDETERMINED = "und"
# With this many languages the filters take 64 MB.
MAX_LANGUAGES = 512

_NGRAM_ORDER = 4
_SLOT_BITS = 20
_NUM_HASHES = 3
# Equal hit counts get slightly different false positive corrections, so scores this close are tied.
_TIE_TOLERANCE = 1e-4
_SPACE = ord(" ")
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bloom filters for languages sorted by descending training size, eight languages per plane."""

    languages: tuple[str, ...]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the false positive rate of each language's Bloom filter."""
        set_bit_counts = [
            np.count_nonzero(self.planes[index // 8] & (1 << index % 8))
            for index in range(len(self.languages))
        ]
        return (np.array(set_bit_counts) / self.planes.shape[1]) ** _NUM_HASHES


def fit_language_filters(
    docs: DataFrame, min_frequency: float = 2e-6, min_ratio: float = 0.3
) -> LanguageBloomFilters:
    """Build the Bloom filters from all rows with a non-null ``lang``, without deduplicating them.

    Real corpora quote other languages, so occurrence alone is a weak signal. An n-gram of one to
    four letters is added to a language's filter if its relative frequency in that language is at
    least ``min_frequency``, and at least ``min_ratio`` times its highest frequency in any language.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(col("lang").cast("string"), text_bytes()).where(
        "lang IS NOT NULL"
    )
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, _build_alphabet_table()),
        "lang string, gram long, n long",
    )
    counts = checkpoint(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    totals = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise InputError(f"the documents name more than {MAX_LANGUAGES} languages")
    indexed_rows = [(*row, index) for index, row in enumerate(totals)]
    languages = create_local_dataframe(
        docs.sparkSession, indexed_rows, "lang string, total long, language int"
    )

    suffixes = array(*(col("gram").bitwiseAND(mask) for mask in _suffix_masks()))
    frequent_ngrams = (
        counts.join(broadcast(languages), "lang")
        .select("language", "total", "n", explode(suffixes).alias("gram"))
        .groupBy("language", "total", "gram")
        .agg(expr("sum(n) / total AS frequency"))
        .withColumn("highest", expr("max(frequency) OVER (PARTITION BY gram)"))
        .where(f"frequency >= greatest({min_frequency}D, {min_ratio}D * highest)")
    )
    # Pack eight slots into each 64-bit word, so the driver collects at most one row per filter word.
    words = frequent_ngrams.select("language", "gram").mapInArrow(
        _compute_filter_bits, "word long, bits long"
    )
    words = words.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    planes = np.zeros((-(-len(totals) // 8), 1 << _SLOT_BITS), np.uint8)
    planes.reshape(-1).view("<i8")[words["word"].to_numpy()] = words["bits"].to_numpy()
    return LanguageBloomFilters(tuple(row.lang for row in totals), planes)


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the estimated fraction of the text's n-grams in that language.

    Only the ``text`` column is read. The result is ``und`` with score 0 if the text is null or has
    no letters, or if no languages were fitted. Ties go to the language with more training text.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_planes = docs.sparkSession.sparkContext.broadcast(filters.planes)
    labels = [UNDETERMINED, *filters.languages]
    alphabet = _build_alphabet_table()
    fp_rates = filters.false_positive_rates()

    def identify(chunk: pa.Array) -> pa.Array:
        texts = decoded(chunk)
        scores = _score_languages(
            broadcast_planes.value, fp_rates, *_extract_ngrams(alphabet, texts)
        )
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        scores = np.vstack([np.where(has_letter, -1.0, 2.0), scores])
        best = (scores >= scores.max(axis=0) - _TIE_TOLERANCE).argmax(axis=0)
        columns = [
            pa.array(labels).take(best),
            pa.array(np.where(best, scores.max(axis=0), 0)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return with_struct_fields(
        docs,
        apply_text_kernel(identify, "lang_pred string, score double", _CHUNK_BYTES),
    )


def filter_identified_languages(
    docs: DataFrame, filters: LanguageBloomFilters, min_score: float = 0.25
) -> DataFrame:
    """Drop rows that have no letters, or whose language score is zero or below ``min_score``.

    If no languages were fitted, only rows without letters are dropped.
    """
    if not filters.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    scored = identify_languages(stash_columns(docs, "text"), filters)
    return restore_columns(
        scored.where((col("score") >= min_score) & (col("score") > 0)), docs, {}
    )


@cache
def _build_alphabet_table() -> np.ndarray:
    """Map letters and marks to 16-bit lowercase codes, and everything else to a space."""
    characters = map(chr, range(CODE_POINT_TABLE_SIZE))
    code_points = np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
            for c in characters
        ]
    )
    # Map letters above U+FFFF into the surrogate and private use ranges, which contain no letters.
    return np.where(
        code_points > 0xFFFF, 0xD800 + code_points % 0x2000, code_points
    ).astype(np.uint16)


def _suffix_masks() -> list[int]:
    """Return the bitmasks that extract the suffix of each length from a packed n-gram."""
    return [(1 << 16 * length) - 1 for length in range(1, _NGRAM_ORDER)] + [-1]


def _extract_ngrams(
    alphabet: np.ndarray, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest n-gram ending at each letter or word end, and the count per text."""
    pad_len = _NGRAM_ORDER - 1
    code_points, offsets = to_code_points(["", *texts], " " * pad_len)
    symbols = alphabet.take(code_points, mode="clip")
    is_letter = symbols != _SPACE
    is_ngram_end = is_letter[pad_len:] | is_letter[pad_len - 1 : -1]
    sizes = np.add.reduceat(is_ngram_end, offsets[1:-1] - pad_len, dtype=np.int64)
    return pack_ngrams(symbols, _NGRAM_ORDER)[is_ngram_end], sizes


def _count_ngrams(
    alphabet: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_chunks() -> Iterator[pa.Table]:
        for batch in split_batches(batches, 8 * _CHUNK_BYTES):
            for lang in batch["lang"].unique():
                for chunk in split_batches(
                    [batch.filter(pc.equal(batch["lang"], lang))], _CHUNK_BYTES
                ):
                    ngrams, counts = value_counts(
                        _extract_ngrams(alphabet, decoded(chunk["text"]))[0]
                    )
                    yield pa.table(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    return preaggregate_counts(count_chunks())


def _hash_to_slots(ngrams: np.ndarray) -> list[np.ndarray]:
    hashed = mix64(ngrams).view(np.int64)
    return [
        hashed >> _SLOT_BITS * index & (1 << _SLOT_BITS) - 1
        for index in range(_NUM_HASHES)
    ]


def _compute_filter_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plane, bit = np.divmod(batch["language"].to_numpy().astype(np.int64), 8)
        for slots in _hash_to_slots(batch["gram"].to_numpy()):
            word, shift = np.divmod(8 * (plane << _SLOT_BITS | slots) + bit, 64)
            yield pa.record_batch({"word": word, "bits": 1 << shift})


def _score_languages(
    planes: np.ndarray, fp_rates: np.ndarray, ngrams: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return n-gram hit rates indexed by (language, text), corrected for false positives."""
    encoded = pa.array(ngrams).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    distinct_ngrams = encoded.dictionary.to_numpy()
    slots = _hash_to_slots(distinct_ngrams & np.array(_suffix_masks())[:, None])
    non_empty = np.flatnonzero(sizes)
    starts = sizes_to_offsets(sizes)[non_empty]
    hit_rates = np.zeros((len(fp_rates), len(sizes)))
    for lang_offset, plane in zip(range(0, len(fp_rates), 8), planes):
        masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
        for bit, hit_rate in enumerate(hit_rates[lang_offset : lang_offset + 8]):
            hits = (masks >> bit & 1).sum(axis=0, dtype=np.int64)
            hit_rate[non_empty] = np.add.reduceat(hits.take(codes), starts) / (
                _NGRAM_ORDER * sizes[non_empty]
            )
    baseline = fp_rates[:, None]
    return np.clip((hit_rates - baseline) / np.maximum(1 - baseline, 1e-9), 0, 1)
