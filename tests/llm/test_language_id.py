import numpy as np
import pytest

from tests.llm.texts import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from vigilmesh.llm.corpus import read_corpus_table
from vigilmesh.llm.language_id import (
    LanguageBloomFilters,
    fit_language_filters,
    identify_languages,
    filter_identified_languages,
)
from vigilmesh.llm.queries import held_out_languages

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (lang, generate_text(seed, 200, lang))
        for lang in SYLLABLES
        for seed in range(10)
    ]
    mislabelled_rows = [
        ("en", generate_text(0, 200, "de")),
        ("en", generate_text(0, 200, "ru")),
    ]
    invalid_rows = [(None, generate_text(1, 5000, "ru")), ("fr", None), ("es", "123")]
    return fit_language_filters(
        make_documents_df(
            spark, rows + mislabelled_rows + invalid_rows, LABELLED_SCHEMA
        )
    )


def predictions(spark, filters, texts):
    result_df = identify_languages(make_documents_df(spark, enumerate(texts)), filters)
    return [(row.lang_pred, row.score) for row in sorted(result_df.collect())]


def test_identifies_unseen_texts_despite_label_noise(spark, filters):
    assert sorted(filters.languages) == sorted(SYLLABLES)
    result = predictions(
        spark, filters, [generate_text(99, 5, lang).upper() for lang in SYLLABLES]
    )
    assert [lang for lang, _ in result] == list(SYLLABLES)
    assert min(score for _, score in result) > 0.8


def test_texts_without_letters_are_undetermined_and_largest_language_wins_ties(
    spark, filters
):
    result = predictions(
        spark, filters, [None, "", "12 ½ !😀", "\N{COMBINING ACUTE ACCENT}", "日本語"]
    )
    # Every language matches only one of the last text's 16 n-grams: the end-of-word marker.
    assert result == [("und", 0)] * 4 + [("en", pytest.approx(1 / 16, abs=1e-4))]


def test_saturated_bloom_filter_does_not_win_on_false_positives(spark, filters):
    noise = np.random.default_rng(0).random(filters.planes.shape) < 0.9
    saturated_filters = LanguageBloomFilters(
        (*filters.languages, "xx"), filters.planes | np.uint8(8) * noise
    )
    assert saturated_filters.false_positive_rates()[-1] == pytest.approx(
        0.729, abs=0.01
    )
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 1500)))
    ((lang, score),) = predictions(
        spark, saturated_filters, [f"{generate_text(7, 200, 'de')} {cjk_text}"]
    )
    assert lang == "de" and score < 0.7


def test_supports_languages_across_multiple_planes(spark):
    def make_text(language, seed):
        return generate_text(seed, 50).translate(
            {c: 0x4E00 + 200 * language + c for c in range(97, 123)}
        )

    rows = [(f"l{language}", make_text(language, 0)) for language in range(20)]
    multi_plane_filters = fit_language_filters(
        make_documents_df(spark, rows, LABELLED_SCHEMA)
    )
    result = predictions(
        spark, multi_plane_filters, [make_text(language, 1) for language in range(20)]
    )
    assert [lang for lang, _ in result] == [lang for lang, _ in rows]


def test_filter_keeps_edge_case_rows_in_known_language(spark, filters):
    rows = [
        row for row in make_edge_case_rows() if row[0] not in (4, 5, 8, -(2**63))
    ] + [(9, "日本語")]
    result = filter_identified_languages(
        make_documents_df(spark, rows), filters
    ).collect()
    assert sorted(str(row.doc_id) for row in result) == [
        *"6667",
        str(2**63 - 1),
        "None",
        "None",
    ]


def test_filter_without_labels_drops_only_texts_without_letters(spark):
    empty_filters = fit_language_filters(
        make_documents_df(spark, [(None, "words")], LABELLED_SCHEMA)
    )
    assert predictions(spark, empty_filters, ["words"]) == [("und", 0)]
    docs_df = make_documents_df(spark, enumerate(["words", "123", None]))
    assert filter_identified_languages(docs_df, empty_filters).collect() == [
        (0, "words")
    ]


def test_held_out_accuracy(spark, tables):
    ground_truth_df = read_corpus_table(spark, tables, "documents")
    held_out = (
        held_out_languages(spark, tables)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 150
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98
