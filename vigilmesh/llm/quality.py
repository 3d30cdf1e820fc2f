"""Per-language quality filtering by perplexity under a model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    exp,
    expr,
    floor,
    log,
    struct,
)

from vigilmesh.functions.sql import aliased_columns
from vigilmesh.llm.corpus import join_on_digest, restore_columns, text_digest
from vigilmesh.llm.kneser_ney import NgramModel, fit_kneser_ney
from vigilmesh.llm.perplexity import compute_perplexities
from vigilmesh.operators.lookups import lookup_join
from vigilmesh.session import checkpoint

# Quantiles are computed from a histogram of all documents, with this many bins per unit of log
# perplexity. Each language has at most a few thousand bins, regardless of its document count.
_NUM_BINS = 1000
# Hold out one in N trusted texts; a language needs a minimum number of them to use their quartiles.
_HELD_OUT_EVERY, _MIN_HELD_OUT = 3, 4


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with at least one good label and no bad or toxic labels."""
    trust_flags = labels.groupBy("doc_id").agg(
        expr("min(quality) = 1 AND coalesce(max(toxic), 0) = 0 AS is_trusted")
    )
    trusted_ids = checkpoint(trust_flags.where("is_trusted").select("doc_id"))
    return lookup_join(docs, trusted_ids, ["doc_id"], "semi")


def compute_held_out_perplexities(trusted_docs: DataFrame, order: int = 5) -> DataFrame:
    """Score a held-out split of the trusted texts with a model trained on the rest.

    Returns ``lang``, ``digest`` and ``perplexity``. A model's perplexity is biased low on its own
    training data, so duplicates of a text are held out together to prevent leakage.
    """
    texts = trusted_docs.select("lang", "text", text_digest())
    is_held_out = expr(f"pmod(crc32(digest), {_HELD_OUT_EVERY}) = 0")
    held_out = texts.where(is_held_out)
    scores = compute_perplexities(
        held_out, fit_kneser_ney(texts.where(~is_held_out), order)
    )
    return lookup_join(held_out.drop("text"), scores, ["digest"])


def classify_quality(
    docs: DataFrame,
    model: NgramModel,
    tolerance: float = 5.0,
    held_out: DataFrame | None = None,
) -> DataFrame:
    """Add ``perplexity``, its ``quartile`` (1 to 4), the ``threshold``, and a ``keep`` flag.

    ``quartile`` is computed over distinct texts with the same ``lang``, so duplicates cannot skew
    it; rows with a null language form their own group. On a log scale, the threshold is
    ``tolerance`` interquartile ranges above the third quartile of the language's texts in
    ``held_out``, the output of ``compute_held_out_perplexities``. Low-quality documents therefore
    cannot raise it, however many there are.

    A language with fewer than four held-out texts falls back to the quartiles of all its texts,
    which detects low-quality texts only if they make up less than a quarter of the total. The
    threshold is inclusive. A null text is scored as an empty one, using only the end-of-text
    probability.
    """
    language = struct(col("lang").cast("string").alias("name")).alias("language")
    bin_col = ceil(log("perplexity") * _NUM_BINS).alias("bin")
    scored = join_on_digest(docs, compute_perplexities(docs, model), language).select(
        "*", bin_col
    )
    limits = _compute_quartiles(scored)
    limit = expr(f"q3 + {tolerance}D * (q3 - q1)")
    if held_out is not None:
        baseline = _compute_quartiles(held_out.select(language, "digest", bin_col))
        baseline = baseline.where(f"n >= {_MIN_HELD_OUT}").select(
            "language", limit.alias("trusted")
        )
        limits = limits.join(baseline, "language", "left")
        limit = coalesce("trusted", limit)
    limits = checkpoint(
        limits.select("language", "q1", "q2", "q3", limit.alias("limit"))
    )
    results = {
        "perplexity": col("perplexity"),
        "quartile": expr("1 + int(bin > q1) + int(bin > q2) + int(bin > q3)"),
        "threshold": exp(floor("limit") / _NUM_BINS),
        "keep": col("bin") <= col("limit"),
    }
    return restore_columns(lookup_join(scored, limits, ["language"]), docs, results)


def _compute_quartiles(df: DataFrame) -> DataFrame:
    """Return the distinct text count and quartile bins for each ``language``."""
    histogram = df.groupBy("language", "bin").agg(count_distinct("digest").alias("n"))
    running_total = "sum(n) OVER (PARTITION BY language ORDER BY bin)"
    cdf = histogram.selectExpr(
        "*", f"{running_total} / sum(n) OVER (PARTITION BY language) AS share"
    )
    quartiles = {f"q{n}": f"min(IF(share >= {n / 4}, bin, NULL))" for n in (1, 2, 3)}
    return cdf.groupBy("language").agg(*aliased_columns(n="sum(n)", **quartiles))
