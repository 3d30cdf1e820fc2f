import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.brute_force import ReferenceKneserNey
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from vigilmesh.llm.corpus import read_corpus_table
from vigilmesh.llm.kneser_ney import fit_kneser_ney
from vigilmesh.llm.quality import classify_quality, filter_trusted_documents
from vigilmesh.llm.queries import perplexity_quality

TRUSTED_TEXTS = [
    *(generate_text(seed, 30, lang) for seed in range(6) for lang in ("en", "ru")),
    "",
    None,
    "a",
]


def test_reference_model_is_normalized_and_estimates_discounts():
    model = ReferenceKneserNey(TRUSTED_TEXTS, 5)
    assert model.discounts[5] != [0, 0.5, 1, 1.5]
    for context in (tuple(b"ther"), tuple(b"?!th"), ("begin",) * 4):
        total = sum(
            model.probability((*context, symbol)) for symbol in [*range(254), "end"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(("where", "order"), [("spark", 1), ("spark", 7), ("tight", 5)])
def test_perplexities_match_reference_model(request, where, order):
    session = request.getfixturevalue(where)
    model = fit_kneser_ney(make_documents_df(session, enumerate(TRUSTED_TEXTS)), order)
    rows = [
        *make_edge_case_rows(),
        (9, TRUSTED_TEXTS[0]),
        (10, generate_text(1, 50, "de")),
    ]
    result = classify_quality(
        make_documents_df(session, rows).withColumn("lang", lit(None)), model
    ).collect()
    reference_model = ReferenceKneserNey(TRUSTED_TEXTS, order)
    assert len(result) == len(rows)
    for row in result:
        assert row.perplexity == pytest.approx(
            reference_model.perplexity(row.text), rel=1e-5
        )


def test_quartile_thresholds_are_computed_per_language(spark):
    model = fit_kneser_ney(make_documents_df(spark, enumerate(TRUSTED_TEXTS)), 3)
    rows = [
        (n, generate_text(100 + n, 300, lang), lang)
        for n in range(40)
        for lang in ("en", "de")
    ]
    rows.append((99, generate_text(0, 300, "de"), "en"))
    docs_df = make_documents_df(spark, rows, "doc_id long, text string, lang string")
    with_duplicates_df = docs_df.union(
        make_documents_df(spark, rows[:1] * 500, docs_df.schema.toDDL())
    )
    dropped = classify_quality(with_duplicates_df, model).where("NOT keep").collect()
    assert [row.doc_id for row in dropped] == [99]

    strict_result = classify_quality(docs_df, model, tolerance=0).collect()
    assert all(
        row.keep == (row.quartile < 4) == (row.perplexity <= row.threshold)
        for row in strict_result
    )
    for lang in ("en", "de"):
        assert 7 <= sum(not row.keep for row in strict_result if row.lang == lang) <= 10


def test_empty_training_set_gives_uniform_perplexity(spark):
    model = fit_kneser_ney(make_documents_df(spark, []), 2)
    result_df = classify_quality(
        make_documents_df(spark, make_edge_case_rows()).withColumn("lang", lit("en")),
        model,
    )
    assert {(round(row.perplexity, 6), row.keep) for row in result_df.collect()} == {
        (255, True)
    }


def test_trusted_documents_require_consistent_high_quality_labels(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, None, 0),
        (4, 1, 1),
        (5, 1, 0),
        (5, 0, 0),
    ]
    trusted_df = filter_trusted_documents(
        make_documents_df(spark, [(doc_id, "text") for doc_id in (None, *range(7))]),
        make_documents_df(
            spark, [*labels, (None, 1, 0)], "doc_id long, quality int, toxic int"
        ),
    )
    assert sorted(row.doc_id for row in trusted_df.collect()) == [1, 2]


def test_query_drops_most_low_quality_and_keeps_high_quality_documents(spark, tables):
    scored_df = perplexity_quality(spark, tables).join(
        read_corpus_table(spark, tables, "labels"), "doc_id"
    )
    keep_rates = dict(
        scored_df.groupBy("quality").agg(expr("avg(int(keep))")).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.3


def test_drops_low_quality_documents_even_when_they_dominate_a_language(spark, output):
    # Synthetic data: text from another language's syllables simulates a large source of spam.
    rows = [
        (n, generate_text(n, 200, "en" if n < 80 else "de"), "en") for n in range(200)
    ]
    docs_df = make_documents_df(spark, rows, "doc_id long, text string, lang string")
    labels_df = make_documents_df(
        spark, [(n, 1, 0) for n in range(60)], "doc_id long, quality int, toxic int"
    )
    docs_df.write.parquet(f"{output}/documents.parquet")
    labels_df.write.parquet(f"{output}/labels.parquet")
    result = perplexity_quality(spark, output).where("keep").collect()
    assert sorted(row.doc_id for row in result) == [*range(80)]
