"""Byte-level interpolated modified Kneser-Ney language models (Chen and Goodman, 1998).

Bytes need no tokenizer or vocabulary and work for every script. They also bound the fan-out of
every join: a context has at most 256 continuations, and an n-gram is the suffix of at most 256
(n+1)-grams.

An n-gram is packed into one integer: a sentinel 1 bit followed by its bytes. Weights are additive.
Each n-gram's weight is its log gain over backing off plus its own log backoff weight as a context,
so a text's log-probability is the sum of the weights of all its n-grams present in the model.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from vigilmesh.errors import InputError
from vigilmesh.functions.sql import literal
from vigilmesh.llm.arrays import (
    split_batches,
    pack_ngrams,
    preaggregate_counts,
    value_counts,
)
from vigilmesh.llm.corpus import text_bytes
from vigilmesh.session import checkpoint

MAX_ORDER = 7
# These two bytes never occur in valid UTF-8. Every byte except BEGIN can be predicted.
BEGIN, END = b"\xfe", b"\xff"
_VOCABULARY_SIZE = 255
_MARKER_REPLACEMENT_TABLE = bytes.maketrans(BEGIN + END, b"\xfd\xfd")
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model: a table of ``gram`` and ``weight``, and the log-probability of unseen bytes."""

    order: int
    weights: DataFrame
    unseen_log_probability: float


def extract_longest_ngrams(
    texts: list[bytes], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each BEGIN marker, byte and END marker, and the count per text."""
    padded = b"".join(
        BEGIN * order + text.translate(_MARKER_REPLACEMENT_TABLE) + END
        for text in texts
    )
    symbols = np.frombuffer(padded, np.uint8)
    is_padding = symbols[order - 1 :] == BEGIN[0]
    ngrams = pack_ngrams(symbols, order)[~(is_padding & np.roll(is_padding, -1))]
    return ngrams | 1 << 8 * order, np.array([len(text) + 2 for text in texts])


def ngram_suffixes(ngrams: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the suffixes of 1, 2, ..., ``order`` bytes of each n-gram."""
    return [ngrams & (1 << 8 * n) - 1 | 1 << 8 * n for n in range(1, order + 1)]


def fit_kneser_ney(train_docs: DataFrame, order: int = 5) -> NgramModel:
    """Fit a smoothed n-gram model on the ``text`` of all rows. Empty input gives a uniform model."""
    if not 1 <= order <= MAX_ORDER:
        raise InputError(f"the order must lie between 1 and {MAX_ORDER}")
    counts = checkpoint(_compute_adjusted_counts(train_docs, order))
    context_window = "OVER (PARTITION BY shiftright(gram, 8))"
    discount = f"{literal(_estimate_discounts(counts, order))}[n - 1][int(least(count, 3)) - 1]"
    discounted = checkpoint(
        counts.selectExpr("*", f"{discount} AS discount").selectExpr(
            "n",
            "gram",
            f"(count - discount) / sum(count) {context_window} AS share",
            f"sum(discount) {context_window} / sum(count) {context_window} AS backoff",
        )
    )

    current_order = discounted.where("n = 1").withColumn(
        "lower", lit(1 / _VOCABULARY_SIZE)
    )
    unigram = current_order.first()
    all_orders = current_order
    for n in range(2, order + 1):
        lower_order = current_order.selectExpr(
            "gram AS ending", "share + backoff * lower AS lower"
        )
        higher_order = discounted.where(f"n = {n}").withColumn(
            "ending", expr(_suffix_expr("n - 1"))
        )
        current_order = checkpoint(
            higher_order.join(lower_order.hint("merge"), "ending").drop("ending")
        )
        all_orders = all_orders.unionByName(current_order)

    terms = all_orders.selectExpr(
        "stack(2, gram, log1p(share / (backoff * lower)), double(NULL),"
        " shiftright(gram, 8), double(NULL), ln(backoff)) AS (gram, gain, as_context)"
    )
    weight = expr("coalesce(max(gain), 0) + coalesce(max(as_context), 0) AS weight")
    weights = checkpoint(terms.where("gram > 1").groupBy("gram").agg(weight))
    return NgramModel(
        order, weights, math.log((unigram.backoff if unigram else 1) / _VOCABULARY_SIZE)
    )


def _suffix_expr(length: str) -> str:
    sentinel = f"shiftleft(1L, 8 * ({length}))"
    return f"(gram & ({sentinel} - 1)) | {sentinel}"


def _compute_adjusted_counts(train_docs: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order, and continuation counts for the lower orders."""

    def count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in split_batches(batches, 1 << 20):
            ngrams, counts = value_counts(
                extract_longest_ngrams(chunk["text"].to_pylist(), order)[0]
            )
            yield pa.table({"gram": ngrams, "count": counts})

    partial_counts = train_docs.select(text_bytes()).mapInArrow(
        lambda batches: preaggregate_counts(count_chunks(batches)),
        "gram long, count long",
    )
    predicted = partial_counts.where(f"gram & 255 != {BEGIN[0]}")
    raw_counts = checkpoint(
        predicted.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    extensions = (
        raw_counts.selectExpr(
            "gram", f"explode(slice(sequence(1, {order}), 1, {order - 1})) AS n"
        )
        .selectExpr("n", f"{_suffix_expr('n + 1')} AS gram")
        .distinct()
    )
    continuation_counts = extensions.groupBy(
        "n", expr(_suffix_expr("n")).alias("gram")
    ).count()
    return continuation_counts.unionByName(raw_counts.withColumn("n", lit(order)))


def _estimate_discounts(counts: DataFrame, order: int) -> list[list[float]]:
    """Estimate three discounts per order from the number of n-grams with counts of 1 to 4."""
    rows = counts.where("count <= 4").groupBy("n", "count").agg(F.count("*")).collect()
    counts_of_counts = {(n, count): num_ngrams for n, count, num_ngrams in rows}

    def estimate_for_order(n: int) -> list[float]:
        t = {count: counts_of_counts.get((n, count), 0) for count in range(1, 5)}
        if not all(t.values()):
            return _FALLBACK_DISCOUNTS
        y = t[1] / (t[1] + 2 * t[2])
        discounts = [k - (k + 1) * y * t[k + 1] / t[k] for k in (1, 2, 3)]
        return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS

    return [estimate_for_order(n) for n in range(1, order + 1)]
