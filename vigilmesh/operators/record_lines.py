"""Validation and parsing of connection records that arrive as comma-separated lines.

Input DataFrames have a file key, ``line_no`` and ``line``; rows with the same key and line number
are duplicates. Lines are validated independently and the results are aggregated per file, so a
file never has to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vigilmesh.domain import FEATURES, NUMERIC_FEATURES, RECORD_WIDTH, TEXT_FEATURES
from vigilmesh.functions.numbers import DECIMAL_PATTERN, INFINITY
from vigilmesh.functions.sql import evaluate_once, case_when, literal, aliased_columns
from vigilmesh.operators.lookups import Lookup, lookup_join
from vigilmesh.operators.taxonomy import with_category
from vigilmesh.operators.vocabulary import Vocabulary

IS_NON_EMPTY_LINE = "line != ''"
FEATURE_HEADER = ",".join(FEATURES)

# A record starts with one numeric field, three text fields and 37 more numeric fields.
_RECORD_PREFIX_PATTERN = r"\A{number}(?:,[^,]*+){{3}}(?:,{number}){{37}}(?:,|\z)"
_NUMERIC_FIELDS_SQL = "try_cast(array_prepend(slice(split(get(head, 4), ','), 1, 37), get(head, 0)) AS ARRAY<DOUBLE>)"

# Fast path: up to 300 digits with no exponent is always finite, so most lines need no parsing.
_PLAIN_NUMBER_PATTERN = r"[+-]?[0-9]{1,300}+(?:\.[0-9]++)?+"
_HAS_VALID_NUMBERS = (
    f"(line RLIKE {literal(_RECORD_PREFIX_PATTERN.format(number=_PLAIN_NUMBER_PATTERN))}"
    f" OR (line RLIKE {literal(_RECORD_PREFIX_PATTERN.format(number=DECIMAL_PATTERN))}"
    f" AND NOT arrays_overlap({_NUMERIC_FIELDS_SQL}, array({INFINITY}, -{INFINITY}))))"
)


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the field count (``width``), the text features and the second-to-last field (``label``).

    Only the leading fields are split into ``head``; the rest stay in one string until needed.
    """
    text_exprs = [
        f"get(head, {FEATURES.index(name)}) AS {name}" for name in TEXT_FEATURES
    ]
    return lines.selectExpr(
        "*", evaluate_once("split(line, ',', 5)") + " AS head"
    ).selectExpr(
        "*",
        *text_exprs,
        "octet_length(line) - octet_length(replace(line, ',', '')) + 1 AS width",
        "substring_index(substring_index(line, ',', -2), ',', 1) AS label",
    )


def select_typed_records(
    split_df: DataFrame, before: Sequence[str], after: Sequence[str] = ()
) -> DataFrame:
    """Select ``before``, the 41 typed features and ``after`` from valid, already split lines."""
    feature_exprs = [
        (
            name
            if name in TEXT_FEATURES
            else f"get(numbers, {NUMERIC_FEATURES.index(name)}) AS {name}"
        )
        for name in FEATURES
    ]
    parsed = split_df.selectExpr(
        "*", f"{evaluate_once(_NUMERIC_FIELDS_SQL)} AS numbers"
    )
    return parsed.selectExpr(*before, *feature_exprs, *after)


def validate_delivery_lines(lines: DataFrame, taxonomy: Lookup) -> DataFrame:
    """Split training or test lines; add ``category``, three error flags and the first ``fault``."""
    has_text_features = " AND ".join(f"{name} != ''" for name in TEXT_FEATURES)
    error_flags = (
        f"struct({IS_NON_EMPTY_LINE} AND width != {RECORD_WIDTH} AS wrong_width, "
        f"width = {RECORD_WIDTH} AND NOT ({has_text_features} AND {_HAS_VALID_NUMBERS}) AS bad_features, "
        f"width = {RECORD_WIDTH} AND category IS NULL AS bad_label)"
    )
    first_error = case_when(
        {
            "width": "flags.wrong_width",
            "feature": "flags.bad_features",
            "label": "flags.bad_label",
        }
    )
    flagged = with_category(split_lines(lines), taxonomy).selectExpr(
        "*", f"{evaluate_once(error_flags)} AS flags"
    )
    return flagged.selectExpr("* EXCEPT (flags)", "flags.*", f"{first_error} AS fault")


def summarize_delivery_validation(validated_lines: DataFrame) -> DataFrame:
    """Return line and error counts, unmapped labels and acceptance status per ``file_id``."""
    file_summary = (
        validated_lines.selectExpr(
            "file_id",
            "line_no",
            f"{IS_NON_EMPTY_LINE} AS has_content",
            "wrong_width",
            "bad_features",
            "IF(bad_label, label, NULL) AS unknown_label",
        )
        .distinct()
        .groupBy("file_id")
        .agg(
            *aliased_columns(
                lines="count_if(has_content)",
                wrong_width="count_if(wrong_width)",
                bad_features="count_if(bad_features)",
                bad_labels="count(unknown_label)",
                unmapped="sort_array(collect_set(unknown_label))",
            )
        )
    )
    return file_summary.selectExpr(
        "*", "wrong_width + bad_features + bad_labels = 0 AS accepted"
    )


def validate_upload_lines(
    lines: DataFrame, vocabulary: Vocabulary, width: int = RECORD_WIDTH
) -> DataFrame:
    """Split uploaded lines, encode their text features, and add the first error as ``fault``."""
    first_error = case_when(
        {
            "width": f"width != {width}",
            "unseen": " OR ".join(f"{name} IS NULL" for name in TEXT_FEATURES),
            "number": f"NOT {_HAS_VALID_NUMBERS}",
        }
    )
    encoded = vocabulary.encode(split_lines(lines), strict=False)
    return encoded.selectExpr(
        "*", f"IF({IS_NON_EMPTY_LINE}, {first_error}, NULL) AS fault"
    )


def summarize_upload_validation(validated_lines: DataFrame) -> DataFrame:
    """Return line counts, the first error and acceptance status per ``upload_id``."""
    invalid_line_no = "IF(fault IS NULL, NULL, line_no)"
    return (
        validated_lines.selectExpr(
            "upload_id", "line_no", f"{IS_NON_EMPTY_LINE} AS has_content", "fault"
        )
        .distinct()
        .groupBy("upload_id")
        .agg(
            *aliased_columns(
                lines="count_if(has_content)",
                bad_lines="count(fault)",
                first_bad_line=f"min({invalid_line_no})",
                reason=f"min_by(fault, {invalid_line_no})",
                accepted="count(fault) = 0",
            )
        )
    )


def split_lines_by_acceptance(
    lines: DataFrame, validation_summary: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split the non-empty lines into those from accepted files and those from rejected files."""
    rejected_files = validation_summary.where("NOT accepted").selectExpr(
        join_key, "TRUE AS refused"
    )
    flagged = lookup_join(
        lines.where(IS_NON_EMPTY_LINE), rejected_files, [join_key], "left"
    )
    return flagged.where("refused IS NULL").drop("refused"), flagged.where(
        "refused"
    ).drop("refused")
