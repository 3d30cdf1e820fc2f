"""Helpers for reading tables as streams and running queries with idempotent batch writes."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.sources.tables import SCHEMAS

# State grows with the number of keys, so keep it on disk and checkpoint only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    With an ``interval`` such as "1 minute", the query polls until stopped; otherwise it processes
    all available data and terminates. ``files_per_batch`` limits the files in each micro-batch;
    if unset, the whole backlog is processed in one batch.
    """

    files_per_batch: int | None = None
    interval: str | None = None


RATE_LIMITED_TRIGGER = Pace(files_per_batch=1000)


def read_stream(
    spark: SparkSession, tables_dir: str, table_name: str, trigger_config: Pace
) -> DataFrame:
    """Read ``<tables_dir>/<table_name>.parquet`` as a stream with its declared schema."""
    # By default, Spark ignores late files that are more than a week older than the newest file.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # Use a glob so the path can be either a single file or a directory of incoming files.
    return reader.parquet(f"{tables_dir}/{{{table_name}.parquet}}")


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    trigger_config: Pace,
    mode: str = "append",
) -> None:
    """Call ``write_batch`` with each micro-batch and its ID, checkpointing under ``output_dir``.

    On restart, Spark replays the unfinished batch with the same ID. Using the batch ID as the
    table version therefore gives exactly-once writes.
    """
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .trigger(**trigger_kwargs)
    )
    with _QUERY_START_LOCK, _apply_state_store_defaults(stream_df.sparkSession):
        query = writer.start(checkpointLocation=f"{output_dir}/stream_progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs; a query copies them at startup."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    spark_context = spark.sparkContext
    if spark_context.master.startswith("local"):
        # State partitions are never coalesced, and 200 state stores is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(spark_context.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
