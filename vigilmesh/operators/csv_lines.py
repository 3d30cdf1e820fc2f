"""Parse CSV exports stored as raw lines, using each file's own header.

Spark's CSV reader applies one header to all files by position and repairs broken quoting. This
module allows the column order to vary between files and quarantines malformed lines instead.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from vigilmesh.errors import InputError
from vigilmesh.functions.numbers import parse_double, parse_long, weighted_mean
from vigilmesh.functions.sql import (
    evaluate_once,
    case_when,
    literal,
    aliased_columns,
    quoted,
)
from vigilmesh.functions.text import parse_csv_fields, is_csv_record, null_if_missing
from vigilmesh.operators.lookups import make_deduplicator, make_lookup_joiner
from vigilmesh.operators.ordering import with_running_totals
from vigilmesh.session import MAX_COLUMNS, checkpoint, run_concurrently

# A quote not closed within this many lines is treated as malformed rather than a multiline value.
MAX_RECORD_LINES = 10_000


class ParsedCsvLines(NamedTuple):
    """Valid records with ``header`` and ``fields``, and malformed lines with a ``reason``."""

    records: DataFrame
    malformed: DataFrame


def parse_csv_lines(lines: DataFrame) -> ParsedCsvLines:
    """Parse rows of ``file_id``, ``line_no`` and ``line``, joining each data line to its header.

    If a header has duplicate names, the first is kept and the rest become null.
    """
    deduplicated_names = "transform(names, (name, i) -> IF(array_position(names, name) = i + 1, name, NULL))"
    header_rows = (
        lines.where(f"line_no = 1 AND line != '' AND {is_csv_record('line')}")
        .dropDuplicates(["file_id"])
        .selectExpr("file_id", f"{parse_csv_fields('line')} AS names")
        .selectExpr("file_id", f"{deduplicated_names} AS header")
    )
    headers, deduplicate = run_concurrently(
        lines.sparkSession,
        lambda: checkpoint(header_rows),
        lambda: make_deduplicator(lines, ["file_id", "line_no"]),
    )
    reason = case_when(
        {
            "no_header": "header IS NULL",
            "quoting": f"NOT {is_csv_record('line')}",
            "width": "size(fields) != size(header)",
        }
    )
    with_header = make_lookup_joiner(headers, ["file_id"], "left")

    def parse_and_validate(df: DataFrame) -> DataFrame:
        parsed = with_header(df).selectExpr(
            "*", f"{evaluate_once(parse_csv_fields('line'))} AS fields"
        )
        return parsed.selectExpr("*", f"{reason} AS reason")

    # Deduplicate where the data is smallest: before parsing, or after filtering to malformed lines.
    data_lines = lines.where("line_no > 1 AND line != ''")
    return ParsedCsvLines(
        records=parse_and_validate(deduplicate(data_lines))
        .where("reason IS NULL")
        .drop("line", "reason"),
        malformed=parse_and_validate(data_lines)
        .where("reason IS NOT NULL")
        .drop("header", "fields")
        .distinct(),
    )


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records that were split at line feeds inside quoted values.

    Each record keeps its first line number, and any trailing carriage return is stripped. Lines are
    merged only if they form a well-formed record, so an unclosed quote cannot corrupt other lines.
    """
    quote_parity = "bigint(regexp_count(line, '\"') % 2)"
    running_totals = with_running_totals(
        lines,
        {"odd": quote_parity},
        ["line_no"],
        ["file_id"],
        f"line_no DIV {MAX_RECORD_LINES}",
    )
    span = f"IF(odd_before % 2 + {quote_parity} > 0, odd_before DIV 2, NULL) AS span"
    with_span = checkpoint(
        running_totals.selectExpr("file_id", "line_no", "line", span)
    )
    span_sizes = with_span.where("span IS NOT NULL").groupBy("file_id", "span").count()
    with_span_size = make_lookup_joiner(
        checkpoint(span_sizes), ["file_id", "span"], "left"
    )(with_span)

    is_mergeable = f"coalesce(count <= {MAX_RECORD_LINES}, FALSE)"
    grouped = with_span_size.where(is_mergeable).groupBy("file_id", "span")
    parts = grouped.agg(
        *aliased_columns(parts="sort_array(collect_list(struct(line_no, line)))")
    )
    record = _strip_carriage_return(r"array_join(parts.line, '\n')")
    record_array = f"array(struct(parts[0].line_no AS line_no, {record} AS line))"
    merged = parts.selectExpr(
        "file_id", f"inline(IF({is_csv_record(record)}, {record_array}, parts))"
    )
    records = merged.union(
        with_span_size.where(f"NOT {is_mergeable}").select(merged.columns)
    )
    return records.selectExpr(
        "file_id", "line_no", f"{_strip_carriage_return('line')} AS line"
    )


def _strip_carriage_return(line: str) -> str:
    return rf"regexp_replace({line}, r'\r\z', '')"


def select_fields(
    records: DataFrame, keep: Sequence[str], column_mapping: Mapping[str, str]
) -> DataFrame:
    """Select fields as string columns, given a mapping of output column name to header name.

    Missing-value markers and columns absent from a file become null.
    """
    field = "get(fields, int(array_position(header, name)) - 1)"
    selected = f"transform({literal(column_mapping.values())}, name -> {field})"
    cleaned = f"transform({selected}, text -> {null_if_missing('text')})"
    return records.selectExpr(*keep, f"{cleaned} AS picked").selectExpr(
        *keep,
        *(
            f"picked[{pos}] AS {quoted(name)}"
            for pos, name in enumerate(column_mapping)
        ),
    )


def select_typed_fields(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select one column per distinct header name, cast to the type inferred from all records.

    Columns are sorted alphabetically. Names that are empty or collide case-insensitively get a
    trailing underscore.
    """
    values = unpivot_fields(records, []).selectExpr(
        "column_name", f"{null_if_missing('val')} AS val"
    )
    types = infer_column_types(values)
    column_mapping = {}
    used_names = {"", *(name.lower() for name in keep)}
    for header in sorted(types):
        name = header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_mapping[name] = header
    casts = (
        f"CAST({quoted(c)} AS {types[h]}) AS {quoted(c)}"
        for c, h in column_mapping.items()
    )
    return select_fields(records, keep, column_mapping).selectExpr(*keep, *casts)


def unpivot_fields(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot records into one row per field, with ``column_name`` and a string ``val``."""
    return (
        records.selectExpr(*keep, "header", "posexplode(fields) AS (pos, val)")
        .selectExpr(*keep, "get(header, pos) AS column_name", "val")
        .where("column_name IS NOT NULL")
    )


def infer_type_sql(text: str) -> str:
    """Return a SQL aggregate for the narrowest of long, double and string that fits all non-nulls.

    An all-null column is inferred as double, which can represent a missing number.
    """
    return case_when(
        {
            "long": f"count({text}) > 0 AND count({parse_long(text)}) = count({text})",
            "double": f"count({parse_double(text)}) = count({text})",
        },
        otherwise="string",
    )


def infer_column_types(values: DataFrame) -> dict[str, str]:
    """Infer each column's type from rows of ``column_name`` and string ``val``."""
    types = values.groupBy("column_name").agg(
        *aliased_columns(kind=infer_type_sql("val"))
    )
    max_columns = MAX_COLUMNS.of(values.sparkSession)
    type_rows = types.take(max_columns + 1)
    if len(type_rows) > max_columns:
        raise InputError(
            f"the files name over {max_columns} columns; if all have a header, raise {MAX_COLUMNS.setting}"
        )
    return dict(type_rows)


def profile_fields(fields: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Infer the type and compute summary statistics of each column in ``unpivot_fields`` output."""
    value_counts = (
        fields.selectExpr(*by, "column_name", f"{null_if_missing('val')} AS val")
        .groupBy(*by, "column_name", "val")
        .agg(*aliased_columns(uses="count(*)"))
        .selectExpr("*", f"{parse_double('val')} AS number")
    )
    is_numeric = "count(number) = count(val)"
    return value_counts.groupBy(*by, "column_name").agg(
        *aliased_columns(
            inferred_type=infer_type_sql("val"),
            n="sum(uses)",
            n_missing="sum(IF(val IS NULL, uses, 0))",
            n_distinct="count(val)",
            min_value=f"IF({is_numeric}, min(number), NULL)",
            max_value=f"IF({is_numeric}, max(number), NULL)",
            mean=f"IF({is_numeric}, {weighted_mean('number', 'uses')}, NULL)",
        )
    )
