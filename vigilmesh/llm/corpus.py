"""Helpers for reading corpus tables and attaching per-text results to document rows."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, sha2, substring, unhex

from vigilmesh.functions.sql import quoted
from vigilmesh.llm.arrays import CHUNK_BYTES, slice_texts_by_size
from vigilmesh.operators.lookups import lookup_join

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB, unless the session already sets a limit.

    Spark's default is 64 MB, and both the JVM and the worker hold several copies of each batch.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, 4 << 20)


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def text_digest() -> Column:
    """Hash the text into a 128-bit join key. Unlike an id, it is never null or ambiguous."""
    return unhex(substring(sha2(text_bytes(), 256), 1, 32)).alias("digest")


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Column:
    """Apply ``kernel`` to a text column's bytes as an Arrow UDF, in chunks of bounded size."""

    @arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts_by_size(texts, chunk_bytes):
                yield kernel(texts[row_slice])

    return apply(text_bytes(column))


def stash_columns(docs: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Select working columns, keeping the ``docs`` columns under collision-free temporary names."""
    stashed_cols = [
        col(quoted(name)).alias(f"_{index}") for index, name in enumerate(docs.columns)
    ]
    return docs.select(*stashed_cols, *working_cols)


def restore_columns(
    stashed_df: DataFrame, docs: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Undo ``stash_columns`` and add the result columns, replacing any with the same name."""
    columns = {
        name.lower(): col(f"_{index}").alias(name)
        for index, name in enumerate(docs.columns)
    }
    columns.update({name: result.alias(name) for name, result in results.items()})
    return stashed_df.select(*columns.values())


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    stashed_df = stash_columns(docs, struct_col.alias("result"))
    field_names = stashed_df.schema["result"].dataType.names
    return restore_columns(
        stashed_df, docs, {name: col("result")[name] for name in field_names}
    )


def join_on_digest(
    docs: DataFrame, lookup_df: DataFrame, *working_cols: Column | str
) -> DataFrame:
    """Apply ``stash_columns``, then left join a checkpointed table that is unique on ``digest``."""
    return lookup_join(
        stash_columns(docs, text_digest(), *working_cols), lookup_df, ["digest"], "left"
    )
