"""A log of past micro-batches, for results that need more history than suits a state store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigilmesh.operators.lookups import lookup_join
from vigilmesh.session import checkpoint
from vigilmesh.sources.versioned import VersionedTable


class BatchLog:
    """Stores each micro-batch as a version of ``rows``, with an index of the keys in each batch.

    The index lets a batch read only the earlier batches that share a key with it. It is compacted
    every ``merge_every`` batches, so index lookups also read only a few directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType,
        partition_by: Sequence[str] = (),
        merge_every: int = 32,
    ):
        self.rows = VersionedTable(
            spark, f"{folder}/rows", schema, partition_by=partition_by
        )
        index_schema = StructType([schema[key] for key in keys]).add(
            "batch_no", "integer"
        )
        self._index = VersionedTable(spark, f"{folder}/keys", index_schema)
        self._keys, self._merge_every = keys, merge_every

    def append_and_recall(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Append a batch and return its rows together with earlier rows that have the same keys."""
        self.rows.write(batch_df, batch_no)
        current_df = self.rows.read([batch_no])
        history_df = self.earlier_rows(current_df, batch_no)
        return current_df if history_df is None else current_df.unionByName(history_df)

    def carry_forward(
        self, batch_df: DataFrame, batch_no: int, subkey_column: str
    ) -> DataFrame:
        """Merge a batch with the previous rows of its keys, then log and return the result.

        Batch rows replace previous rows with the same key and ``subkey_column``. In a log written
        this way, the latest batch containing a key holds all current rows for that key.
        """
        key_versions_df, versions = self._index_and_find(
            batch_df, batch_no, only_last=True
        )
        if versions:
            previous_df = lookup_join(
                self.rows.read(versions), key_versions_df, [*self._keys, "version"]
            )
            join_keys = [*self._keys, subkey_column]
            unchanged_df = previous_df.join(
                batch_df.select(*join_keys).hint("merge"), join_keys, "anti"
            )
            batch_df = batch_df.unionByName(unchanged_df.drop("version"))
        self.rows.write(batch_df, batch_no)
        return self.rows.read([batch_no]).drop("version")

    def earlier_rows(self, batch_df: DataFrame, batch_no: int) -> DataFrame | None:
        """Index a batch and return the earlier rows with matching keys, or None if none match."""
        key_versions_df, versions = self._index_and_find(
            batch_df, batch_no, only_last=False
        )
        if not versions:
            return None
        history_df = self.rows.read(versions)
        return lookup_join(
            history_df, key_versions_df, [*self._keys, "version"]
        ).select(history_df.columns)

    def _index_and_find(
        self, batch_df: DataFrame, batch_no: int, only_last: bool
    ) -> tuple[DataFrame | None, list[int]]:
        """Index a batch; return its keys' earlier (key, version) pairs and the distinct versions."""
        # The first batch has no history to look up, so defer indexing it until the second batch.
        if batch_no == 0:
            return None, []
        if batch_no == 1:
            self._index.write(self._index_entries(self.rows.read([0]), 0), 0)
        last_compaction = (batch_no - 1) // self._merge_every * self._merge_every
        index_df = self._index.read(range(last_compaction, batch_no)).drop("version")
        entries_df = self._index_entries(batch_df, batch_no)
        self._index.write(
            entries_df if batch_no % self._merge_every else entries_df.union(index_df),
            batch_no,
        )

        batch_keys_df = self._index.read([batch_no]).where(f"batch_no = {batch_no}")
        matched_df = lookup_join(
            index_df, batch_keys_df.selectExpr(*self._keys), self._keys, "semi"
        )
        if only_last:
            matched_df = matched_df.groupBy(*self._keys).max("batch_no")
        matched_df = checkpoint(matched_df.toDF(*self._keys, "version"))
        return matched_df, [
            row.version for row in matched_df.select("version").distinct().collect()
        ]

    def _index_entries(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        return batch_df.selectExpr(*self._keys, f"{batch_no} AS batch_no").distinct()
