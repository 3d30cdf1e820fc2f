"""Read directories of raw files into the input tables that the jobs expect."""

import re
import warnings
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.functions.sql import literal
from vigilmesh.operators.ordering import with_presorted_position
from vigilmesh.session import create_local_dataframe
from vigilmesh.sources.files import absolute_path, exists, glob_entries, glob_paths

# Marker, checksum and other metadata files written alongside the data files.
_METADATA_FILE_PATTERN = re.compile(
    r"/(_SUCCESS|_temporary|_spark_metadata|\.DS_Store|\.[^/]*\.crc)$"
)


class HiddenFilesWarning(UserWarning):
    """A directory contains data that Spark skips because its name marks it as hidden."""


def read_lines(
    spark: SparkSession, folder: str, key: str = "file_id", line_end: str | None = None
) -> DataFrame:
    """Read text files recursively into one row per line: ``key``, ``line_no`` and ``line``.

    The key is the file's path relative to ``folder`` or, for a glob pattern, starting at the
    first segment with a wildcard. Files are scanned once, large files are split across tasks,
    and lines are numbered without shuffling them.
    """
    warn_of_hidden_files(spark, folder)
    # Spark reports paths as URIs, where a plus sign must not be decoded as a space.
    root = re.split(r"/[^/]*[*?{\[]", absolute_path(spark, folder))[0].rstrip("/")
    prefix_pattern = f"^[^/]*(//[^/]*)?/([^/]*/){{0,{root.count('/')}}}"
    relative_path_expr = (
        f"regexp_replace(_metadata.file_path, {literal(prefix_pattern)}, '')"
    )
    lines_df = spark.read.text(
        folder, lineSep=line_end, recursiveFileLookup=True
    ).selectExpr(
        f"url_decode(replace({relative_path_expr}, '+', '%2B')) AS {key}",
        "_metadata.file_block_start AS piece",
        "value AS line",
    )
    numbered_df = with_presorted_position(lines_df, [key], "piece")
    return numbered_df.selectExpr(key, "position + 1 AS line_no", "line")


def warn_of_hidden_files(spark: SparkSession, folder: str) -> None:
    """Warn about files and directories that Spark skips for a leading underscore or dot."""
    level_globs = takewhile(
        lambda level: exists(spark, f"{level}/*"),
        (folder + "/*" * depth for depth in count()),
    )
    candidates = (
        path for level in level_globs for path in glob_paths(spark, f"{level}/[_.]*")
    )
    if hidden_paths := [
        path for path in candidates if not _METADATA_FILE_PATTERN.search(path)
    ]:
        message = f"rename these to have them read: {', '.join(hidden_paths)}"
        warnings.warn(message, HiddenFilesWarning, stacklevel=3)


def read_connection_files(
    spark: SparkSession, train_dir: str, test_dir: str
) -> DataFrame:
    """Union the lines of the training and test directories, flagged by ``is_test``."""
    train_lines, test_lines = (
        read_lines(spark, folder).selectExpr(
            f"concat('{split}/', file_id) AS file_id",
            "line_no",
            f"{literal(split == 'test')} AS is_test",
            "line",
        )
        for split, folder in (("train", train_dir), ("test", test_dir))
    )
    return train_lines.unionByName(test_lines)


def read_result_files(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Read run directories into a ``result_files`` table, with the directory name as ``run_id``.

    Only JSON files have a body. Each directory also gets a row with a null ``file_name``, so
    that runs without files still appear.
    """
    run_entries, file_entries = (
        glob_entries(spark, runs_dir + suffix) for suffix in ("/*", "/*/*")
    )
    rows = [
        (path.split("/")[-1], None)
        for path, is_file in run_entries.items()
        if not is_file
    ]
    rows += [path.split("/")[-2:] for path, is_file in file_entries.items() if is_file]
    files_df = create_local_dataframe(spark, rows, "run_id string, file_name string")
    if exists(spark, f"{runs_dir}/*/*.json"):
        bodies_df = spark.read.load(f"{runs_dir}/*/*.json", "binaryFile").selectExpr(
            "split_part(path, '/', -2) AS run_id",
            "split_part(path, '/', -1) AS file_name",
            "string(content) AS body",
        )
        files_df = files_df.join(bodies_df.hint("merge"), files_df.columns, "left")
    else:
        files_df = files_df.selectExpr("*", "string(NULL) AS body")
    return files_df.selectExpr("*", "0L AS version_id", "timestamp(NULL) AS written_at")
