"""Storage for file ingestion results: per-file verdicts, accepted rows and quarantined lines."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.operators.lookups import lookup_join
from vigilmesh.operators.ordering import get_latest_records
from vigilmesh.session import checkpoint, run_concurrently
from vigilmesh.sources.versioned import VersionedTable


class DeliveryStore:
    """Stores ingestion results. Redelivering a file replaces its verdict, rows and quarantine.

    Rows are visible only if their version matches the file's latest verdict. Unlike a partition
    overwrite, this also works when the file is now rejected or empty, and it does not need one
    partition per file.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark, self._key = spark, key
        self._verdicts = VersionedTable(spark, f"{folder}/verdicts")
        self._accepted = VersionedTable(
            spark, f"{folder}/accepted", partition_by=partition_by
        )
        self._quarantine = VersionedTable(spark, f"{folder}/quarantine")

    def is_empty(self) -> bool:
        return not self._verdicts.versions()

    def save(
        self, verdicts: DataFrame, accepted: DataFrame, quarantined: DataFrame
    ) -> None:
        """Save one delivery atomically. The verdicts are written last and act as the commit."""
        version = max(self._accepted.next_version(), self._quarantine.next_version())
        self._accepted = replace(self._accepted, schema=accepted.schema)
        # Sort by file key so that reading one file's rows can skip most Parquet pages.
        sorted_df = accepted.sortWithinPartitions(
            *self._accepted.partition_by, self._key, "line_no"
        )
        run_concurrently(
            self._spark,
            lambda: self._accepted.write(sorted_df, version),
            lambda: self._quarantine.write(quarantined, version),
        )
        self._verdicts.write(verdicts, version)

    def verdicts(self) -> DataFrame:
        return self._newest_verdicts().drop("version")

    def accepted(self) -> DataFrame:
        return self._current(self._accepted)

    def quarantined(self) -> DataFrame:
        return self._current(self._quarantine)

    def _newest_verdicts(self) -> DataFrame:
        return get_latest_records(self._verdicts.read(), [self._key], ["version"])

    def _current(self, table: VersionedTable) -> DataFrame:
        versions = self._verdicts.versions()
        df = table.read(versions)
        if len(versions) > 1:
            join_keys = [self._key, "version"]
            latest_versions_df = checkpoint(
                self._newest_verdicts().selectExpr(*join_keys)
            )
            df = lookup_join(df, latest_versions_df, join_keys, "semi")
        return df.drop("version")
