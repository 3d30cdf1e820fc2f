"""Spark SQL expressions for finiteness checks, strict number parsing and seeded hashing."""

from collections.abc import Sequence

from vigilmesh.functions.sql import quoted_column_list, literal

INFINITY = "double('inf')"

# Stricter than Spark's casts, which also accept padding, suffixes such as 3d and words such as NaN.
DECIMAL_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
INTEGER_PATTERN = r"[+-]?[0-9]++"


def matches_fully(text: str, pattern: str) -> str:
    """Check that the entire text matches. Unlike ``$``, this rejects a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def is_finite(number: str) -> str:
    """Return false for null, NaN and infinite values."""
    return f"({number} IS NOT NULL AND abs(double({number})) < {INFINITY})"


def finite_or_null(number: str) -> str:
    return f"IF(abs(double({number})) < {INFINITY}, double({number}), NULL)"


def all_finite(numbers: str) -> str:
    """Check that an array is non-null, non-empty and free of null, NaN and infinite values."""
    # array_contains returns null rather than false when the array contains a null.
    return (
        f"coalesce(NOT array_contains({numbers}, float('nan'))"
        f" AND array_max({numbers}) < {INFINITY} AND array_min({numbers}) > -{INFINITY}, FALSE)"
    )


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def weighted_mean(number: str, weight: str) -> str:
    """Aggregate rows into a weighted mean, skipping rows with a null value or weight."""
    effective_weight = f"IF({number} IS NULL, NULL, double({weight}))"
    return f"try_divide(sum(double({weight}) * {number}), sum({effective_weight}))"


def parse_long(text: str) -> str:
    """Parse an optionally signed 64-bit integer, returning null for any other input."""
    return (
        f"IF({matches_fully(text, INTEGER_PATTERN)}, try_cast({text} AS BIGINT), NULL)"
    )


def parse_double(text: str) -> str:
    """Parse a finite decimal with an optional exponent, returning null for any other input."""
    number = finite_or_null(f"try_cast({text} AS DOUBLE)")
    return f"IF({matches_fully(text, DECIMAL_PATTERN)}, {number}, NULL)"


def random_key(seed: int, columns: Sequence[str], salt: str = "shuffle") -> str:
    """Hash the seed and the row's values into a uniformly distributed 64-bit key.

    Unlike ``rand()``, the key is stable across repartitioning and task retries. Keys generated
    with different salts are independent of each other.
    """
    return f"xxhash64({literal(salt)}, {literal(seed)}, {quoted_column_list(columns)})"
