"""Spark session setup, tuning thresholds, and the shared directory for checkpoints and outputs."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training and streaming rerun the same query plans, so a larger codegen cache pays off.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile larger methods, which whole-stage codegen can emit for wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


class TuningThreshold(NamedTuple):
    """A size at which an operator switches strategy. It affects performance, never results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Lookup tables with up to this many entries are inlined as literals in the query plan.
INLINE_ENTRIES = TuningThreshold("spark.vigilmesh.inlineEntries", 256)
# Larger lookup tables are broadcast up to this measured size and use a shuffle join above it.
BROADCAST_BYTES = TuningThreshold("spark.vigilmesh.broadcastBytes", 64 * 1024 * 1024)
# Target rows per task when splitting a hot key.
TASK_ROWS = TuningThreshold("spark.vigilmesh.taskRows", 1_000_000)
# Target rows per task when sorting into a random order.
SORT_ROWS = TuningThreshold("spark.vigilmesh.sortRows", 250_000)
# Maximum records per client that a task holds during strictly sequential training.
TRAINING_SEGMENT_ROWS = TuningThreshold("spark.vigilmesh.legRows", 262_144)
# A safety limit, not a strategy switch: in headerless files, every value becomes a new column name.
MAX_COLUMNS = TuningThreshold("spark.vigilmesh.maxColumns", 10_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("vigilmesh")
    builder = builder.config(map={**_SESSION_DEFAULTS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory that all executors can access and that survives executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local sessions may leave it unset.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vigilmesh-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    scratch_dir = f"{get_shared_dir(spark)}/vigilmesh/{prefix}-{uuid.uuid4().hex}"
    logger.info("writing to %s", scratch_dir)
    return scratch_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so executor loss cannot change it."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small, single-partition DataFrame that is read without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
