"""Text cleaning and comma-separated records."""

from vigilmesh.functions.numbers import matches_fully
from vigilmesh.functions.sql import literal

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# What CSV exports write in place of a missing value.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Possessive quantifiers keep matching linear, and off the call stack, however long a field is.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def normalize_text(text: str) -> str:
    """Lower case without surrounding white space; ``trim`` alone would strip only spaces."""
    return f"lower(btrim({text}, {literal(WHITE_SPACE)}))"


def parse_yes_no(text: str) -> str:
    """1 for yes and 0 for no, in any case and padding; null for anything else."""
    return f"try_element_at({literal({'yes': 1, 'no': 0})}, {normalize_text(text)})"


def null_if_missing(text: str) -> str:
    return f"IF({text} IN ({', '.join(map(literal, NULL_MARKERS))}), NULL, {text})"


def is_csv_record(line: str) -> str:
    """Whether the line is quoted as RFC 4180 demands."""
    record = f"(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+"
    return f"""(NOT contains({line}, '"') OR {matches_fully(line, record)})"""


def parse_csv_fields(line: str) -> str:
    """The unquoted fields of a well-formed record, however many it has."""
    raw = f"regexp_extract_all(concat({line}, ','), {literal(f'({_CSV_FIELD_PATTERN}),')}, 1)"
    inner = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    unquoted = (
        f"""transform({raw}, field -> IF(startswith(field, '"'), {inner}, field))"""
    )
    return f"""IF(contains({line}, '"'), {unquoted}, split({line}, ','))"""
