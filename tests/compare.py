"""Helpers for comparing a DataFrame with expected rows or DuckDB results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from vigilmesh.expected import load_expected_sql
from vigilmesh.sources.tables import SCHEMAS

EXPECTED_SQL = load_expected_sql()


def run_sql(query: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query with each input table in ``tables_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(
    df: DataFrame | pa.Table, expected: Iterable[tuple], tolerance=1e-9
) -> None:
    actual = to_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame | pa.Table, job_name: str, tables_dir: str
) -> None:
    """Assert that column names, types and values match the job's DuckDB reference query."""
    actual = df.toArrow() if isinstance(df, DataFrame) else df
    expected = run_sql(EXPECTED_SQL[job_name], tables_dir)
    assert actual.schema.names == expected.schema.names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert_rows_equal(actual, to_sorted_rows(expected))


def _normalize_type(kind: pa.DataType) -> pa.DataType:
    """Normalize an Arrow type so that comparisons ignore list element nullability."""
    return (
        pa.list_(_normalize_type(kind.value_type)) if pa.types.is_list(kind) else kind
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | list)
    ]
    return [
        (is_null, type(value).__name__, value) for is_null, value in exact_values
    ], repr(row[-1])[:8]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
