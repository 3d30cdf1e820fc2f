"""Fuzz the strict parsers against Python's csv and json modules using randomly mutated text."""

import csv
import json
import random
import sys
import unicodedata
from decimal import ROUND_UP, Context, Decimal

from vigilmesh.functions.json_arrays import parse_number_array, parse_count_matrix
from vigilmesh.functions.text import WHITE_SPACE, parse_csv_fields, is_csv_record
from vigilmesh.session import create_local_dataframe

JSON_FRAGMENTS = [*"[],  \n\t\f0019.-+eE", ".0", "null", '"', "NaN", "9" * 17]


def assert_matches_reference_parser(
    spark, expression: str, texts: list[str], reference_parser
) -> None:
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    results = df.selectExpr("text", expression).collect()
    assert 0.05 < sum(parsed is not None for _, parsed in results) / len(texts) < 0.95
    for text, parsed in results:
        assert parsed == reference_parser(text), repr(text)


def generate_corrupted_texts(seeds: list[str], fragments: list[str]) -> list[str]:
    rng, texts = random.Random(0), []
    for _ in range(8000):
        characters = list(rng.choice(seeds))
        for _ in range(rng.randrange(1, 4)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randrange(2)] = rng.choice([*fragments, ""])
        texts.append("".join(characters))
    return [text for text in texts if text]


def load_json(text: str):
    # Extreme exponents round to infinity or the smallest positive value instead of raising.
    to_decimal = Context(prec=200, rounding=ROUND_UP, traps=[]).create_decimal
    try:
        return json.loads(
            text, parse_int=to_decimal, parse_float=to_decimal, parse_constant=str
        )
    except ValueError:
        return None


def is_list_of(value, element_type: type, size: int | None = None) -> bool:
    has_valid_shape = isinstance(value, list) and size in (None, len(value))
    return has_valid_shape and all(
        isinstance(element, element_type) for element in value
    )


def test_csv_parser_matches_reference(spark):
    def parse(line):
        try:
            (fields,) = csv.reader([line], strict=True)
        except csv.Error:
            return None
        # Python's csv module accepts quotes in unquoted fields, so rescan the line to reject them.
        remaining = line
        for field in fields:
            if '"' in field and not remaining.startswith('"'):
                return None
            remaining = remaining[
                len(field) + field.count('"') + 2 * remaining.startswith('"') + 1 :
            ]
        return fields

    lines = generate_corrupted_texts(
        ['a,"b,""c""",', ',"",é \U0001f600'], [*'",\\ x', '""', "\U0001f600"]
    )
    assert_matches_reference_parser(
        spark,
        f"IF({is_csv_record('text')}, {parse_csv_fields('text')}, NULL)",
        lines,
        parse,
    )


def test_number_array_parser_matches_reference(spark):
    def parse(text):
        numbers = load_json(text)
        return list(map(float, numbers)) if is_list_of(numbers, Decimal) else None

    texts = generate_corrupted_texts(["[0.5, -1e-2, 30]", "[]"], JSON_FRAGMENTS)
    assert_matches_reference_parser(spark, parse_number_array("text"), texts, parse)


def test_count_matrix_parser_matches_reference(spark):
    def parse(text):
        rows = load_json(text)
        if not (
            is_list_of(rows, list, 2)
            and all(is_list_of(row, Decimal, 2) for row in rows)
        ):
            return None
        cells = rows[0] + rows[1]
        if not all(
            0 <= cell < 2**63 and cell == cell.to_integral_value() for cell in cells
        ):
            return None
        return list(map(int, cells)) if sum(map(int, cells)) < 2**63 else None

    seeds = ["[[3.0, 10], [0, 100.0]]", "[[2.50e1,0e0],[9223372036854775000,700]]"]
    assert_matches_reference_parser(
        spark,
        parse_count_matrix("text", 2),
        generate_corrupted_texts(seeds, JSON_FRAGMENTS),
        parse,
    )


def test_whitespace_covers_all_unicode_separators():
    separators = {
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c)[0] == "Z"
    }
    assert set(WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")
