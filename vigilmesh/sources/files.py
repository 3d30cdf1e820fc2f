"""Hadoop file system helpers for listing paths and for small JSON I/O without a Spark job."""

import json
from typing import Any

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def glob_entries(spark: SparkSession, pattern: str) -> dict[str, bool]:
    """Map each path that matches a glob pattern to whether it is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    return {status.getPath().toString(): status.isFile() for status in statuses}


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists, or whether a glob pattern has any match."""
    return count_glob_matches(spark, pattern) > 0


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(bytearray(json.dumps(document), "utf-8"))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON file, returning None if it is missing or invalid (e.g. partially written)."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
