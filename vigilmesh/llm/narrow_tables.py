"""Checkpointing for narrow tables (a few numeric columns) that graph algorithms read repeatedly."""

from pyspark.sql import DataFrame

from vigilmesh.session import checkpoint


def narrow_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and coalesce it so that it is read in a single wave of tasks.

    Shuffle partitions are sized for text data. A narrow table has so little data per partition
    that launching a task for each one would cost more than reading it.
    """
    return checkpoint(df).coalesce(df.sparkSession.sparkContext.defaultParallelism)
