"""Mapping attack labels to categories and filtering out invalid connection records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vigilmesh.domain import ATTACKS_BY_CLASS, FEATURES
from vigilmesh.functions.classes import class_code
from vigilmesh.functions.sql import evaluate_once, case_when, aliased_columns, quoted
from vigilmesh.operators.columns import is_complete
from vigilmesh.operators.lookups import Lookup

STANDARD_TAXONOMY = Lookup(
    {
        attack: category
        for category, attacks in ATTACKS_BY_CLASS.items()
        for attack in attacks
    },
    "string",
)


def with_category(
    records: DataFrame, taxonomy: Lookup, label_col: str = "label"
) -> DataFrame:
    """Add ``category`` by exact-match lookup of the label; null if the label is unmapped."""
    return taxonomy.apply(records, label_col, "category")


def filter_valid_records(
    records: DataFrame, taxonomy: Lookup, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Keep records with complete features and a known label; add ``category`` and ``class_code``."""
    return (
        with_category(records.where(is_complete(records, features)), taxonomy)
        .where("category IS NOT NULL")
        .selectExpr("*", f"{class_code('category')} AS class_code")
    )


def with_rejection_reason(
    records: DataFrame, taxonomy: Lookup, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``category`` and the ``reason``, if any, that ``filter_valid_records`` drops the record."""
    reason = case_when(
        {
            "incomplete_features": f"NOT {is_complete(records, features)}",
            "unmapped_label": "category IS NULL",
        }
    )
    return with_category(records, taxonomy).selectExpr(
        "*", f"{evaluate_once(reason)} AS reason"
    )


def unmapped_label_counts(
    records: DataFrame, taxonomy: Lookup, row_id: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count and first row id for each unmapped label, including null."""
    unmapped = with_category(records, taxonomy).where("category IS NULL")
    return unmapped.groupBy(*by, "label").agg(
        *aliased_columns(n="count(*)", first_row=f"min({quoted(row_id)})")
    )
