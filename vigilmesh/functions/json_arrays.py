"""Strict parsing of top-level JSON arrays of numbers.

``from_json`` alone is too lenient: it accepts trailing text, null entries, quoted numbers and NaN.
"""

from vigilmesh.functions.numbers import matches_fully
from vigilmesh.functions.sql import literal

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NUMBER_PARTS_PATTERN = r"([0-9]+)\.?([0-9]*)[eE]?(.*)"
# Fast path for the usual count format. Summing a few hundred of these cannot overflow 64 bits.
_SIMPLE_COUNT_PATTERN = r"(?:0|[1-9][0-9]{0,14}+)(?:\.0)?+"


def parse_number_array(body: str) -> str:
    """Parse a JSON array of numbers into doubles, returning null for any other input."""
    pattern = rf"{_WHITESPACE_PATTERN}(?:\[{_WHITESPACE_PATTERN}\]|{_array_pattern(_NUMBER_PATTERN, '*+')}){_WHITESPACE_PATTERN}"
    return f"IF({matches_fully(body, pattern)}, CAST({_extract_number_tokens(body)} AS ARRAY<DOUBLE>), NULL)"


def parse_count_matrix(body: str, size: int) -> str:
    """Parse a ``size`` x ``size`` JSON matrix of counts into a row-major array, or null if invalid.

    A count is a non-negative whole number, such as 3, 3.0 or 3e0. The total must fit in 64 bits.
    """
    integer_tokens = _extract_number_tokens(f"replace({body}, '.0', '')")
    simple_counts = f"try_cast({integer_tokens} AS ARRAY<BIGINT>)"
    counts = f"transform({_extract_number_tokens(body)}, token -> {_parse_exact_count('token')})"
    total = f"aggregate({counts}, 0L, (so_far, n) -> try_add(so_far, n))"
    return (
        f"CASE WHEN {matches_fully(body, _square_matrix_pattern(_SIMPLE_COUNT_PATTERN, size))} THEN {simple_counts} "
        f"WHEN {matches_fully(body, _square_matrix_pattern(_NUMBER_PATTERN, size))} AND {total} >= 0 THEN {counts} END"
    )


def _parse_exact_count(token: str) -> str:
    """Parse a JSON number as a count, or null if invalid. Uses the digits to avoid rounding."""
    integer, fraction, exponent = (
        f"regexp_extract({token}, {literal(_NUMBER_PARTS_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    digits = f"trim(TRAILING '0' FROM concat({integer}, {fraction}))"
    n_zeros = f"coalesce(try_cast({exponent} AS DOUBLE), 0) + length({integer}) - length({digits})"
    return (
        f"CASE WHEN {digits} = '' THEN 0L "
        f"WHEN NOT startswith({token}, '-') AND {n_zeros} >= 0 AND {n_zeros} < 19 "
        f"THEN try_cast(concat({digits}, repeat('0', int({n_zeros}))) AS BIGINT) END"
    )


def _square_matrix_pattern(cell: str, size: int) -> str:
    quantifier = f"{{{size - 1}}}"
    return (
        _WHITESPACE_PATTERN
        + _array_pattern(_array_pattern(cell, quantifier), quantifier)
        + _WHITESPACE_PATTERN
    )


def _array_pattern(element: str, quantifier: str) -> str:
    return rf"\[{_WHITESPACE_PATTERN}{element}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}{element}{_WHITESPACE_PATTERN}){quantifier}\]"


def _extract_number_tokens(body: str) -> str:
    return f"regexp_extract_all({body}, {literal(_NUMBER_PATTERN)}, 0)"
