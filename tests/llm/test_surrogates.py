"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import ipaddress
import re

import pytest

from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)
from vigilmesh.errors import InputError
from vigilmesh.llm.entities import GIVEN_NAMES
from vigilmesh.llm.surrogates import replace_personal_data

# Input text -> (expected entity kinds, regex that the pseudonymized text must match).
PII_FORMAT_CASES = {
    "write to Jo.Doe7@mail.example.org.": (
        "email",
        r"write to [A-Z]\w\.[A-Z]\w\w\d@\w{4}\.\w{7}\.org\.",
    ),
    "联系ivan@почта.example吧": ("email", r"联系[a-z]{4}@[а-я]{5}\.example吧"),
    "call +1 (202) 555-0143!": ("phone", r"call \+1 \(\d{3}\) \d{3}-\d{4}!"),
    "or 202.555.0143": ("phone", r"or \d{3}\.\d{3}\.\d{4}"),
    "+44 20 7946 0958": ("phone", r"\+44 \d\d \d{4} \d{4}"),
    "192.0.2.17": ("ipv4", r"\d{3}\.\d\.\d\.\d\d"),
    "2001:db8::8a2e:7334": ("ipv6", r"\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{4}"),
    "4111 1111 1111 1111": ("card", r"4\d{3}( \d{4}){3}"),
    "4111111111111111": ("card", r"4\d{15}"),
    "ssn 000-12-3456": ("ssn", r"ssn \d{3}-\d\d-\d{4}"),
    'auth_token = "00ff00ff00ff00ff"': ("secret", r'auth_token = "(\d\d[a-f]{2}){4}"'),
    "Mary Smith": ("given_name surname", r"[A-Z]\w+ [A-Z][a-z]{4}"),
    "Dr. Smith met John Okafor. Okafor's dog left.": (
        "given_name surname",
        r"Dr\. \w{5} met \w+ (\w{6})\. \1's dog left\.",
    ),
    "Ольга Петрова": ("given_name surname", r"[А-Я][а-я]+ [А-Я][а-я]{3}ова"),
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "On 2024-05-17 at 12:30:45, release 1.2.3.4.5 gave pi as 3.1415926535897932.",
    "The password: required. Use std::vector, and ask @someone about Smith charts.",
]


def pseudonymize_texts(spark, texts, key="key"):
    rows = replace_personal_data(
        make_documents_df(spark, enumerate(texts)), key
    ).collect()
    return dict(zip(texts, sorted(rows)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def results(spark):
    return pseudonymize_texts(
        spark, [*PII_FORMAT_CASES, *NON_PII_TEXTS, "JO.DOE7@MAIL.EXAMPLE.ORG"]
    )


@pytest.mark.parametrize("text", PII_FORMAT_CASES)
def test_surrogates_preserve_format_and_script(results, text):
    kinds, pattern = PII_FORMAT_CASES[text]
    assert results[text].entity_kinds == kinds.split()
    assert re.fullmatch(pattern, results[text].text) and results[text].text != text


def test_texts_without_pii_are_unchanged(results):
    assert [
        (results[text].text, results[text].n_entities) for text in NON_PII_TEXTS
    ] == [(text, 0) for text in NON_PII_TEXTS]


def test_given_name_surrogates_preserve_gender(results):
    assert results["Mary Smith"].text.split()[0] in GIVEN_NAMES["Latin", "female"]
    assert results["Ольга Петрова"].text.split()[0] in GIVEN_NAMES["Cyrillic", "female"]
    words = results["Dr. Smith met John Okafor. Okafor's dog left."].text.split()
    assert words[3] in set(GIVEN_NAMES["Latin", "male"]) - {"John"}
    assert words[1] == results["Mary Smith"].text.split()[1] != "Smith"


def test_entity_gets_same_surrogate_across_formats(results):
    replaced = {text: row.text for text, row in results.items()}
    assert extract_digits(replaced["call +1 (202) 555-0143!"]) == "1" + extract_digits(
        replaced["or 202.555.0143"]
    )
    assert (
        extract_digits(replaced["4111 1111 1111 1111"]) == replaced["4111111111111111"]
    )
    assert (
        replaced["JO.DOE7@MAIL.EXAMPLE.ORG"]
        in replaced["write to Jo.Doe7@mail.example.org."].upper()
    )


def test_surrogate_card_numbers_and_ip_addresses_are_valid(results):
    card_digits = map(int, reversed(results["4111111111111111"].text))
    assert (
        sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(card_digits)) % 10
        == 0
    )
    for address in ("192.0.2.17", "2001:db8::8a2e:7334"):
        ipaddress.ip_address(results[address].text)


def test_surrogates_depend_on_key_but_not_partitioning(spark, tight, results):
    same_key = pseudonymize_texts(tight, list(PII_FORMAT_CASES))
    other_key = pseudonymize_texts(spark, list(PII_FORMAT_CASES), "other key")
    assert all(
        results[text].text == same_key[text].text != other_key[text].text
        for text in PII_FORMAT_CASES
    )


def test_surrogates_are_unique_and_avoid_real_values_in_small_value_space(spark):
    names = [
        f"Mr. {consonant}{vowel}"
        for consonant in "BCDFGHJKLMNPRST"
        for vowel in "aeiou"
    ]
    surrogates = {row.text for row in pseudonymize_texts(spark, names).values()}
    assert len(surrogates) == len(names) and not surrogates & set(names)


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(0, 30_000)} {'a.' * 20_000} {'7' * 20_000} 192.0.2.17"
    rows = [
        *make_edge_case_rows(),
        (None, "192.0.2.17"),
        (6, "192.0.2.17"),
        (6, "192.0.2.17"),
        (9, long_text),
    ]
    result = replace_personal_data(make_documents_df(spark, rows), "key").collect()
    surrogate_ip = next(
        row.text for row in result if row.doc_id is None and row.n_entities
    )
    assert sort_rows(row[:2] for row in result) == sort_rows(
        (doc_id, text and text.replace("192.0.2.17", surrogate_ip))
        for doc_id, text in rows
    )


def test_rejects_name_list_with_single_entry(spark):
    with pytest.raises(InputError):
        replace_personal_data(
            make_documents_df(spark, []), "key", {("Latin", "female"): ["Ada"]}
        )
