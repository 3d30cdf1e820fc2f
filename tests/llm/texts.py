"""Synthetic text generators and edge-case rows that every corpus operator must handle."""

import random

from vigilmesh.session import create_local_dataframe

SYLLABLES = {
    "en": "th er ing and ou wh ly ed st ion".split(),
    "de": "sch ung keit ei ü ß tz ver ge pf".split(),
    "ru": "ско ни ра то вы же ли да ще ть".split(),
}


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_replacements):
    """Return the text with `n_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


def make_edge_case_rows():
    """Return null, empty and very long texts, duplicate rows, and null, duplicate and extreme IDs."""
    duplicate_text = generate_text("twice", 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "one"),
        (5, "ONE"),
        (6, duplicate_text),
        (6, duplicate_text),
        (6, generate_text("same id", 40)),
        (None, duplicate_text),
        (None, generate_text("no id", 40)),
        (2**63 - 1, duplicate_text),
        (-(2**63), "naïve 😀 日本語のテキスト \x00 ΟΔΟΣ é İ"),
        (7, generate_text("long", 40_000)),
        (8, "ab" * 5000),
    ]


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    return create_local_dataframe(spark, rows, schema).repartition(3)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
