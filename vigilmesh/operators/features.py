"""Fitted preprocessing state that transforms raw records into model input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from vigilmesh.domain import CLASSES, FEATURES
from vigilmesh.functions.sql import array_of, evaluate_once, aliased_columns, quoted
from vigilmesh.operators.columns import column_name_at, text_columns
from vigilmesh.operators.scaling import (
    FeatureScale,
    ValuePart,
    fit_scales,
    combine_partial_scales,
    standardize_sql,
)
from vigilmesh.operators.vocabulary import Vocabulary
from vigilmesh.session import INLINE_ENTRIES


def text_features(records: DataFrame, features: Sequence[str] = FEATURES) -> list[str]:
    """Return the text-typed feature columns, which need vocabulary encoding."""
    return [column for column in text_columns(records) if column in features]


@dataclass(frozen=True)
class FeatureState:
    """Vocabularies, scaler and class list. A model is only valid with its training-time state."""

    vocabulary: Vocabulary
    scales: tuple[FeatureScale, ...]
    classes: tuple[str, ...] = CLASSES

    @classmethod
    def fit(
        cls,
        records: DataFrame,
        features: Sequence[str] = FEATURES,
        train_filter: str = "NOT is_test",
    ) -> "FeatureState":
        """Fit the vocabularies on all records and the scaler on those matching ``train_filter``.

        Features must have no missing values. The vocabularies include test records so that a
        service seen only in the test set still gets a code. Small vocabularies need only one scan,
        because the scale of an encoded feature can be derived from its value counts.
        """
        text_cols = text_features(records, features)
        max_rows = (
            len(features) - len(text_cols) + INLINE_ENTRIES.of(records.sparkSession)
        )
        summary = (
            _summarize(records, features, text_cols, train_filter).take(max_rows + 1)
            if text_cols
            else []
        )
        if 0 < len(summary) <= max_rows:
            return cls(*_fit_from_summary(summary, features, text_cols))
        vocabulary = Vocabulary.fit(records, text_cols)
        encoded_df = vocabulary.encode(records.where(train_filter), strict=False)
        return cls(vocabulary, fit_scales(encoded_df, features))

    def transform(self, records: DataFrame) -> DataFrame:
        """Encode the text features in place and add the standardised ``features`` vector."""
        return self.standardize(self.vocabulary.encode(records))

    def standardize(self, encoded_df: DataFrame) -> DataFrame:
        """Add the ``features`` vector to records whose text features are already encoded."""
        return encoded_df.selectExpr(
            "*", f"{evaluate_once(standardize_sql(self.scales))} AS features"
        )


def _summarize(
    records: DataFrame,
    features: Sequence[str],
    text_cols: Sequence[str],
    train_filter: str,
) -> DataFrame:
    """Compute training-set counts per text value and moments of non-zero numeric values.

    Most counters and rates are 0, so filtering out zeros skips most of the aggregation.
    """
    numeric_cols = [feature for feature in features if feature not in text_cols]
    vector = array_of(
        ["1D"] * len(text_cols) + [f"double({quoted(name)})" for name in numeric_cols]
    )
    when_clauses = " ".join(
        f"WHEN {pos} THEN {quoted(name)}" for pos, name in enumerate(text_cols)
    )
    agg_exprs = aliased_columns(
        n="count_if(trains)",
        mean="avg(value)",
        variance="var_pop(value)",
        minimum="min(value)",
        maximum="max(value)",
    )
    return (
        records.selectExpr(
            *map(quoted, text_cols),
            f"{train_filter} AS trains",
            f"posexplode({vector}) AS (pos, value)",
        )
        .where(f"value != 0 AND (trains OR pos < {len(text_cols)})")
        .groupBy("pos", *aliased_columns(val=f"CASE pos {when_clauses} ELSE '' END"))
        .agg(*agg_exprs)
        .selectExpr(
            f"{column_name_at([*text_cols, *numeric_cols])} AS feature",
            "val",
            *ValuePart._fields,
        )
    )


def _fit_from_summary(
    summary: list[Row], features: Sequence[str], text_cols: Sequence[str]
) -> tuple[Vocabulary, tuple[FeatureScale, ...]]:
    value_counts = {
        (row.feature, row.val): row.n for row in summary if row.feature in text_cols
    }
    nonzero_stats = {
        row.feature: ValuePart(*row[2:])
        for row in summary
        if row.feature not in text_cols
    }
    n_train = sum(
        n for (feature, _), n in value_counts.items() if feature == text_cols[0]
    )
    vocabulary = Vocabulary.of_values(value_counts, text_cols)

    def get_partial_stats(feature: str) -> list[ValuePart]:
        if feature in text_cols:
            codes = [
                (val, code) for name, val, code in vocabulary.entries if name == feature
            ]
            return [
                ValuePart.copies(value_counts[feature, val], float(code))
                for val, code in codes
            ]
        nonzero = nonzero_stats.get(feature, ValuePart.copies(0, 0.0))
        return [nonzero, ValuePart.copies(n_train - nonzero.n, 0.0)]

    return vocabulary, tuple(
        combine_partial_scales(feature, get_partial_stats(feature))
        for feature in features
    )
