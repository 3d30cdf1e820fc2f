"""Read and write directories of CSV files with a header and RFC 4180 quoting."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigilmesh.functions.sql import quoted
from vigilmesh.functions.text import null_if_missing
from vigilmesh.operators.columns import unpivot_text_columns
from vigilmesh.operators.csv_lines import infer_column_types, parse_csv_lines
from vigilmesh.session import TASK_ROWS, run_concurrently
from vigilmesh.sources.tables import table_writer, write_table
from vigilmesh.sources.text_files import warn_of_hidden_files

# Spark's defaults escape with backslashes, trim on write and drop NUL characters between quotes.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV, overwriting any previous export. Nulls and empty strings become empty fields."""
    # Multiline CSV files are not splittable, so cap each file at one task's worth of rows.
    max_rows_per_file = TASK_ROWS.of(df.sparkSession)
    writer = table_writer(df, path).options(
        **_CSV_OPTIONS, maxRecordsPerFile=max_rows_per_file
    )
    writer.csv(path, emptyValue="", lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with a common header, failing on a header mismatch or malformed record.

    With a schema, only empty fields are null. Without one, missing-value markers such as NA are
    also null, and each column is cast to the narrowest type that fits all its values.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    warn_of_hidden_files(spark, path)
    df = reader.csv(path, schema=schema, recursiveFileLookup=True)
    return df if schema else _with_inferred_types(df)


def write_from_csv_lines(
    lines: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: str,
    name: str,
) -> DataFrame:
    """Parse CSV lines, write the transformed records, and send the rest to ``malformed_lines``."""
    records_df, malformed_df = parse_csv_lines(lines)
    written_df, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_table(transform(records_df), f"{output}/{name}"),
        lambda: write_table(malformed_df, f"{output}/malformed_lines"),
    )
    return written_df


def _with_inferred_types(raw_df: DataFrame) -> DataFrame:
    quoted_names = {column: quoted(column) for column in raw_df.columns}
    cleaned_df = raw_df.selectExpr(
        *(f"{null_if_missing(name)} AS {name}" for name in quoted_names.values())
    )
    column_types = infer_column_types(unpivot_text_columns(cleaned_df, raw_df.columns))
    return cleaned_df.selectExpr(
        *(
            f"CAST({name} AS {column_types.get(c, 'double')}) AS {name}"
            for c, name in quoted_names.items()
        )
    )
