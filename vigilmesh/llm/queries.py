"""Table-level jobs that apply the corpus operators."""

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vigilmesh.errors import InputError
from vigilmesh.llm.bpe import BpeCodec, round_trip
from vigilmesh.llm.chat import format_conversations
from vigilmesh.llm.corpus import read_corpus_table
from vigilmesh.llm.decontamination import flag_contamination
from vigilmesh.llm.fingerprints import fingerprint, with_edit_classes
from vigilmesh.llm.kneser_ney import fit_kneser_ney
from vigilmesh.llm.language_id import fit_language_filters, identify_languages
from vigilmesh.llm.near_duplicates import MinHashSettings, near_duplicate_classes
from vigilmesh.llm.quality import (
    classify_quality,
    compute_held_out_perplexities,
    filter_trusted_documents,
)
from vigilmesh.llm.repeated_spans import remove_repeated_spans
from vigilmesh.llm.sharding import shard_documents
from vigilmesh.llm.surrogates import replace_personal_data
from vigilmesh.session import run_concurrently

logger = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.vigilmesh.llm.surrogateSecret"
_DEFAULT_SURROGATE_KEY = "vigilmesh"
DEFAULT_TOKENIZER = "word_bpe_49k.json"


def get_surrogate_key(spark: SparkSession) -> str:
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        logger.warning(
            "without %s, anyone can test guesses at real values", SURROGATE_KEY_SETTING
        )
    return key or _DEFAULT_SURROGATE_KEY


def load_codec(tokenizer: str | None = None) -> BpeCodec:
    """Load a tokenizer file, defaulting to the word-level tokenizer in ``TOKENIZER_DIR``."""
    if tokenizer is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}"
        )
    return BpeCodec.from_file(
        tokenizer or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_corpus_table(spark, tables, "documents")


def balanced_shards(spark: SparkSession, tables: str, n_shards: int = 8) -> DataFrame:
    """Partition documents into shards of similar byte size, co-locating identical texts."""
    sharded_df = shard_documents(_read_documents(spark, tables), n_shards)
    return sharded_df.selectExpr(
        "* EXCEPT (shard, slot)",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def pii_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each text with its PII replaced, plus the count and kinds of detected entities."""
    pseudonymized_df = replace_personal_data(
        _read_documents(spark, tables), get_surrogate_key(spark)
    )
    return pseudonymized_df.select("doc_id", "text", "n_entities", "entity_kinds")


def tokenize_with_checksums(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Return each document's token ids, with checksums of the ids and the decoded text."""
    return round_trip(docs.select("doc_id", "text"), codec).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, tables: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and checksums of both outputs."""
    return tokenize_with_checksums(
        _read_documents(spark, tables), load_codec(tokenizer)
    ).drop("token_ids")


def perplexity_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the documents marked as trusted in ``labels``, then classify all by perplexity."""
    docs = _read_documents(spark, tables).select("doc_id", "lang", "text")
    trusted_df = filter_trusted_documents(
        docs, read_corpus_table(spark, tables, "labels")
    )
    model, held_out_perplexities = run_concurrently(
        spark,
        lambda: fit_kneser_ney(trusted_df),
        lambda: compute_held_out_perplexities(trusted_df),
    )
    return classify_quality(docs, model, held_out=held_out_perplexities).drop("text")


def held_out_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Train language identification on an 80% split, then predict every document's language."""
    is_held_out = expr("crc32(binary(string(doc_id))) % 5 = 0")
    docs = _read_documents(spark, tables).withColumn("held_out", is_held_out)
    filters = fit_language_filters(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), filters).drop(
        "text"
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the spans of 50+ bytes repeated from earlier documents, and checksum the rest."""
    return remove_repeated_spans(
        _read_documents(spark, tables).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Report the ``benchmark`` items in each document, including variants with changed values."""
    docs = _read_documents(spark, tables).select("doc_id", "text")
    return flag_contamination(docs, read_corpus_table(spark, tables, "benchmark")).drop(
        "text"
    )


def near_duplicates(
    spark: SparkSession, tables: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their five-word shingles."""
    docs = _read_documents(spark, tables).select("doc_id", "text")
    return near_duplicate_classes(docs, MinHashSettings(threshold)).drop("text")


def edit_fingerprints(
    spark: SparkSession, tables: str, similarity: float = 0.9
) -> DataFrame:
    """Return each document's fingerprint and its near-duplicate cluster by edit distance."""
    clustered_df = with_edit_classes(
        _read_documents(spark, tables).select("doc_id", "text"), similarity
    )
    return clustered_df.withColumn("fingerprint", fingerprint()).drop("text")


def formatted_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Format ``conversations`` as training texts, with the spans that contribute to the loss."""
    return format_conversations(read_corpus_table(spark, tables, "conversations"))


CORPUS_JOBS = (
    held_out_languages,
    perplexity_quality,
    near_duplicates,
    edit_fingerprints,
    repeated_passages,
    benchmark_leaks,
    pii_surrogates,
    formatted_chats,
    bpe_round_trip,
    balanced_shards,
)

# DuckDB SQL version of ``near_duplicates``. Compares every pair of documents that share a shingle.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other FROM shared
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT doc_id, coalesce(min(n), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
