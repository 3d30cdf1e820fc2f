"""Append-only tables in which each write adds a ``version=<n>`` directory.

A version is committed once Spark writes its success marker. Earlier versions are not modified,
so an interrupted write loses no data, and write cost is proportional to the changed rows.
Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigilmesh.operators.ordering import get_latest_records
from vigilmesh.sources.files import glob_paths
from vigilmesh.sources.tables import SUCCESS_MARKER, table_writer


@dataclass(frozen=True)
class VersionedTable:
    """A table of versioned batches. Without a ``schema``, inference costs an extra Spark job."""

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    _: KW_ONLY
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return self._numbers(f"version=*/{SUCCESS_MARKER}")

    def next_version(self) -> int:
        """Return the next version number not used by any write, committed or not."""
        return max(self._numbers("version=*"), default=-1) + 1

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write a version. Streams pass their batch number to make replays idempotent."""
        version = self.next_version() if version is None else version
        version_path = f"{self.path}/version={version}"
        writer = table_writer(df, version_path).partitionBy(*self.partition_by)
        writer.format(self.file_format).save(version_path)
        return version

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions (default: all committed), including a ``version`` column."""
        versions = self.versions() if versions is None else versions
        if not versions and self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if not versions:
            return self.spark.createDataFrame([], self.schema).selectExpr(
                "*", "0 AS version"
            )
        reader = self.spark.read.format(self.file_format).option("basePath", self.path)
        version_paths = [f"{self.path}/version={version}" for version in versions]
        return reader.load(version_paths, schema=self.schema)

    def _numbers(self, pattern: str) -> list[int]:
        paths = glob_paths(self.spark, f"{self.path}/{pattern}")
        return sorted(int(re.findall(r"/version=(\d+)", path)[-1]) for path in paths)


class KeyedTable:
    """A merge-on-read table: each upsert adds a version, and reads return the latest row per key.

    Every ``snapshot_every`` versions the current rows are compacted into a snapshot, and readers
    skip all earlier versions. Disable snapshots for tables whose keys are rarely updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        snapshot_every: int | None = 32,
    ):
        self._keys = keys
        self._snapshot_every = snapshot_every
        self._changes = VersionedTable(
            spark, f"{path}/changes", schema, file_format=file_format
        )
        self._snapshots = replace(self._changes, path=f"{path}/snapshots")

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows by key. ``df`` must contain at most one row per key."""
        if version is None:
            version = max(self._changes.next_version(), self._snapshots.next_version())
        self._changes.write(df.sortWithinPartitions(*self._keys), version)
        snapshot_due = (
            self._snapshot_every and (version + 1) % self._snapshot_every == 0
        )
        if snapshot_due and version not in self._snapshots.versions():
            self._snapshots.write(self.read(), version)

    def read(self) -> DataFrame:
        """Return the latest row for each key. Filters on key columns are pushed down to the scan."""
        latest_snapshot = self._snapshots.versions()[-1:]
        change_versions = [
            v for v in self._changes.versions() if v > max(latest_snapshot, default=-1)
        ]
        df = (
            self._snapshots.read(latest_snapshot)
            if latest_snapshot
            else self._changes.read(change_versions)
        )
        if latest_snapshot and change_versions:
            df = df.unionByName(self._changes.read(change_versions))
        if len(latest_snapshot + change_versions) > 1:
            df = get_latest_records(df, self._keys, ["version"])
        return df.drop("version")
