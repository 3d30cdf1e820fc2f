"""Corpus pipeline: filter, deduplicate, decontaminate, anonymise and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns, regardless of their names. Nulls in columns
other than ``text`` never drop a row, texts are not truncated, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.llm.corpus import read_corpus_table
from vigilmesh.llm.decontamination import drop_contaminated
from vigilmesh.llm.language_id import fit_language_filters, filter_identified_languages
from vigilmesh.llm.near_duplicates import drop_near_duplicates
from vigilmesh.llm.queries import load_codec, get_surrogate_key, tokenize_with_checksums
from vigilmesh.llm.surrogates import with_surrogate_text
from vigilmesh.session import new_scratch_dir
from vigilmesh.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on labelled rows; drop texts that match none or contain no letters."""
    return filter_identified_languages(docs, fit_language_filters(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster (shingle similarity >= 80%)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def anonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute the character counts of modified texts."""
    return with_surrogate_text(docs, get_surrogate_key(spark))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with checksums of the ids and of the decoded text."""
    return tokenize_with_checksums(docs, load_codec())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", anonymise),
    ("bpe", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under ``output_dir``."""
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
