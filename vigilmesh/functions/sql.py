"""Helpers for rendering identifiers and values as Spark SQL strings."""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_column_list(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def split_array(array: str, sizes: Sequence[int]) -> list[str]:
    """Split an array into consecutive slices of the given sizes, starting at the first element."""
    starts = accumulate(sizes, initial=1)
    return [f"slice({array}, {start}, {size})" for start, size in zip(starts, sizes)]


def literal(value: Any) -> str:
    """Render a number, string, mapping or sequence as a SQL literal. Strings are safely escaped."""
    if isinstance(value, str):
        if value.isprintable() and "'" not in value and "${" not in value:
            return f"r'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, Mapping):
        return f"map({', '.join(literal(part) for entry in value.items() for part in entry)})"
    return "NULL" if value is None else array_of(map(literal, value))


def case_when(cases: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the first key of ``cases`` whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}" for name, condition in cases.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def evaluate_once(expression: str) -> str:
    """Wrap a long or expensive expression in a generator so that it is evaluated only once.

    The optimiser inlines a projected expression into every downstream filter, and codegen fuses it
    with the scan into one method, which can grow too large for the JIT. A generator avoids both.
    """
    return f"explode(array({expression}))"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
