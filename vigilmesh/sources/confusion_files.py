"""Confusion matrix storage: one JSON file per run and client, holding the latest round."""

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.operators.ordering import get_latest_records
from vigilmesh.session import INLINE_ENTRIES, checkpoint, shuffle_partitions
from vigilmesh.sources.files import exists, glob_paths

_PARTITION_COLUMNS = ("run_id", "client_id")
_SCHEMA = "run_id bigint, client_id bigint, round_no int, matrix array<array<bigint>>"
_COLUMNS = (*_PARTITION_COLUMNS, "round_no", "matrix")


class ConfusionMatrixStore:
    """Stores matrices as nested JSON arrays, partitioned as ``run_id=<r>/client_id=<c>``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def upsert(self, matrices: DataFrame) -> None:
        """Upsert each client's latest matrix, unless the stored one is from a later round."""
        latest_df = get_latest_records(
            matrices.selectExpr(*_COLUMNS), _PARTITION_COLUMNS, ["round_no"]
        )
        if exists(self._spark, self._folder):
            latest_df = checkpoint(self._not_outdated(checkpoint(latest_df)))
        # Rows are tiny but each becomes a file, so repartition to avoid coalescing into one task.
        repartitioned_df = latest_df.repartition(shuffle_partitions(self._spark))
        writer = repartitioned_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*_PARTITION_COLUMNS).json(self._folder)

    def read(
        self, run_id: int | None = None, client_id: int | None = None
    ) -> DataFrame:
        """Read the stored matrices, optionally filtered by run, client or both."""
        reader = self._spark.read.schema(_SCHEMA).option("basePath", self._folder)
        stored_df = reader.json(
            self._folder if run_id is None else f"{self._folder}/run_id={run_id}"
        )
        filtered_df = (
            stored_df
            if client_id is None
            else stored_df.where(f"client_id = {client_id}")
        )
        return filtered_df.selectExpr(*_COLUMNS)

    def _not_outdated(self, matrices: DataFrame) -> DataFrame:
        """Drop matrices that are older than the stored round.

        Only the partitions of the affected runs are read, unless there are too many to list.
        """
        max_runs = INLINE_ENTRIES.of(self._spark)
        run_ids = [
            row.run_id
            for row in matrices.select("run_id").distinct().take(max_runs + 1)
        ]
        run_glob = (
            "*"
            if len(run_ids) > max_runs or None in run_ids
            else f"{{{','.join(map(str, run_ids))}}}"
        )
        partition_paths = glob_paths(self._spark, f"{self._folder}/run_id={run_glob}")
        if not partition_paths:
            return matrices
        stored_df = (
            self._spark.read.schema(_SCHEMA)
            .option("basePath", self._folder)
            .json(partition_paths)
        )
        stored_rounds_df = stored_df.selectExpr(
            *_PARTITION_COLUMNS, "round_no AS stored_round"
        )
        joined_df = matrices.join(stored_rounds_df, list(_PARTITION_COLUMNS), "left")
        return joined_df.where(
            "stored_round IS NULL OR round_no >= stored_round"
        ).select(*_COLUMNS)
