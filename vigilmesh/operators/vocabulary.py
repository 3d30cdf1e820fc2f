"""Ordinal encoding: a string's code is its rank within its column, in code-point order."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vigilmesh.functions.sql import literal, quoted
from vigilmesh.operators.columns import unpivot_text_columns
from vigilmesh.operators.lookups import Lookup
from vigilmesh.operators.ordering import with_position
from vigilmesh.session import INLINE_ENTRIES, checkpoint, create_local_dataframe

VOCABULARY_SCHEMA = "column_name string, val string, code bigint"


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null ``(column_name, val)`` pairs of ``columns`` in a single scan."""
    return unpivot_text_columns(df, columns).where("val IS NOT NULL").distinct()


def assign_codes(values_df: DataFrame) -> DataFrame:
    """Add an ordinal ``code`` to each distinct ``(column_name, val)`` row."""
    ranked_df = with_position(values_df, order=["val"], by=["column_name"])
    return ranked_df.selectExpr("* EXCEPT (position, group_size)", "position AS code")


@dataclass(frozen=True)
class Vocabulary:
    """A value-to-code mapping for one or more string columns.

    Low-cardinality vocabularies, such as protocols, are held as tuples and encoded with an inline
    expression. High-cardinality ones, such as addresses, stay in a DataFrame and use a join.
    """

    columns: tuple[str, ...]
    entries: list[tuple[str, str, int]] | DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        values_df = distinct_values(df, columns)
        local_values = _collect_if_small(values_df)
        if local_values is None:
            return cls(tuple(columns), checkpoint(assign_codes(values_df)))
        return cls.of_values(local_values, columns)

    @classmethod
    def of_values(
        cls, values: Collection[tuple[str, str]], columns: Sequence[str]
    ) -> "Vocabulary":
        """Build a vocabulary from a small collection of distinct ``(column_name, val)`` pairs."""
        entries = [
            (column, val, code)
            for column in columns
            for code, val in enumerate(
                sorted(val for name, val in values if name == column)
            )
        ]
        return cls(tuple(columns), entries)

    @classmethod
    def from_table(cls, table: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        table = table.selectExpr("column_name", "val", "code")
        local_entries = _collect_if_small(table)
        return cls(tuple(columns), table if local_entries is None else local_entries)

    def to_table(self, spark: SparkSession) -> DataFrame:
        if isinstance(self.entries, DataFrame):
            return self.entries
        return create_local_dataframe(spark, self.entries, VOCABULARY_SCHEMA)

    def encode(
        self,
        df: DataFrame,
        output_cols: Mapping[str, str] | None = None,
        strict: bool = True,
    ) -> DataFrame:
        """Encode each column in place, or into the column that ``output_cols`` maps it to.

        Nulls are preserved. An unseen value fails the job if ``strict`` and becomes null otherwise.
        """
        encoded_df = df
        for column in self.columns:
            lookup = self._lookup(column)
            output_col = (output_cols or {}).get(column, column)
            if not strict:
                encoded_df = lookup.apply(encoded_df, column, output_col, unjoined=df)
                continue
            quoted_col = quoted(column)
            error_expr = f"raise_error(concat({literal(f'unseen value in {column}: ')}, {quoted_col}))"
            code = expr(
                f"coalesce(_code, IF({quoted_col} IS NULL, NULL, {error_expr}))"
            )
            with_code_df = lookup.apply(encoded_df, column, "_code", unjoined=df)
            encoded_df = with_code_df.withColumn(output_col, code).drop("_code")
        return encoded_df

    def decode(
        self, df: DataFrame, input_cols: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Invert ``encode``; ``input_cols`` is the mapping passed to it as ``output_cols``."""
        decoded_df = df
        for column in self.columns:
            input_col = (input_cols or {}).get(column, column)
            decoded_df = self._lookup(column, inverse=True).apply(
                decoded_df, input_col, column, unjoined=df
            )
        return decoded_df

    def _lookup(self, column: str, inverse: bool = False) -> Lookup:
        value_type = "string" if inverse else "bigint"
        if isinstance(self.entries, DataFrame):
            key_value_cols = ("code", "val") if inverse else ("val", "code")
            column_entries_df = self.entries.where(f"column_name = {literal(column)}")
            return Lookup(column_entries_df.selectExpr(*key_value_cols), value_type)
        codes = {val: code for name, val, code in self.entries if name == column}
        return Lookup(
            {code: val for val, code in codes.items()} if inverse else codes, value_type
        )


def merge_values(vocabulary_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Merge values into a vocabulary table and return each one's ``old_code`` and ``new_code``."""
    merged_df = (
        vocabulary_df.selectExpr("column_name", "val", "code AS old_code")
        .unionByName(values_df, allowMissingColumns=True)
        .groupBy("column_name", "val")
        .agg(expr("max(old_code) AS old_code"))
    )
    return assign_codes(merged_df).withColumnRenamed("code", "new_code")


def _collect_if_small(df: DataFrame) -> list[tuple] | None:
    max_rows = INLINE_ENTRIES.of(df.sparkSession)
    rows = df.take(max_rows + 1)
    return [tuple(row) for row in rows] if len(rows) <= max_rows else None
