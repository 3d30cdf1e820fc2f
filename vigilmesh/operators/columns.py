"""Select columns by type and unpivot them into long format.

Unpivoted tables have one row per input row and column, with the column's position in ``pos``.
Grouping by ``pos`` is partially aggregated in the scan task, so the unpivoted rows are never
shuffled, and the generated code stays small regardless of the number of columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from vigilmesh.functions.numbers import finite_or_null, is_finite
from vigilmesh.functions.sql import array_of, literal, quoted


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return _columns_of_type(df, StringType, exclude)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return _columns_of_type(df, NumericType, exclude)


def floating_columns(df: DataFrame) -> list[str]:
    return _columns_of_type(df, FloatType | DoubleType, ())


def is_present(df: DataFrame, column: str) -> str:
    """Return SQL checking that the column is neither null nor NaN."""
    not_nan = (
        f" AND NOT isnan({quoted(column)})" if column in floating_columns(df) else ""
    )
    return f"({quoted(column)} IS NOT NULL{not_nan})"


def is_complete(df: DataFrame, columns: Sequence[str]) -> str:
    """Return SQL checking that none of the columns is null, NaN or infinite."""
    float_columns = floating_columns(df)
    conditions = (
        (
            is_finite(quoted(column))
            if column in float_columns
            else f"{quoted(column)} IS NOT NULL"
        )
        for column in columns
    )
    return f"({' AND '.join(conditions)})"


def column_name_at(columns: Sequence[str], position: str = "pos") -> str:
    """Return SQL for the source column name of an unpivoted row."""
    return f"CAST({literal(columns)} AS ARRAY<STRING>)[{position}]"


def to_double_array(columns: Sequence[str]) -> str:
    """Return SQL that combines the columns into an array of doubles."""
    return f"CAST({array_of(f'double({quoted(column)})' for column in columns)} AS ARRAY<DOUBLE>)"


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``pos`` and ``value``. Non-finite values become null."""
    unpivoted = df.selectExpr(
        *keep, f"posexplode({to_double_array(columns)}) AS (pos, value)"
    )
    return unpivoted.selectExpr(
        "* EXCEPT (value)", f"{finite_or_null('value')} AS value"
    )


def unpivot_text_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``column_name`` and a string ``val``, preserving nulls."""
    string_array = f"CAST({array_of(f'string({quoted(column)})' for column in columns)} AS ARRAY<STRING>)"
    unpivoted = df.selectExpr(*keep, f"posexplode({string_array}) AS (pos, val)")
    return unpivoted.selectExpr(
        f"{column_name_at(columns)} AS column_name", "* EXCEPT (pos)"
    )


def pad_missing_columns(unpivoted: DataFrame, n_columns: int) -> DataFrame:
    """Add a row of nulls per ``pos``, so that the columns of an empty table are still reported."""
    positions = unpivoted.sparkSession.range(n_columns, numPartitions=1).selectExpr(
        "int(id) AS pos"
    )
    return unpivoted.unionByName(positions, allowMissingColumns=True)


def _columns_of_type(
    df: DataFrame, data_type: type, exclude: Sequence[str]
) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in exclude
    ]
