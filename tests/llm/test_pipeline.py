import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    sort_rows,
)
from vigilmesh.llm.bpe import round_trip
from vigilmesh.llm.corpus import SCHEMAS
from vigilmesh.llm.decontamination import flag_contamination
from vigilmesh.llm.fingerprints import with_edit_classes
from vigilmesh.llm.kneser_ney import fit_kneser_ney
from vigilmesh.llm.language_id import fit_language_filters, identify_languages
from vigilmesh.llm.near_duplicates import near_duplicate_classes
from vigilmesh.llm.quality import classify_quality
from vigilmesh.llm.queries import load_codec
from vigilmesh.llm.repeated_spans import remove_repeated_spans
from vigilmesh.llm.surrogates import replace_personal_data

BENCHMARK_QUESTION = generate_text("question", 25)
# The name and email address are synthetic test data.
PII_TEXT = f"{generate_text('private', 60)} Mary Smith mary@example.org"
# Column names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = """
    digest node root count origin edges language bin place replacements result _0 _salt a.b
""".split()
RESULT_COLUMNS = (
    "score lang_pred component_id kept coverage n_entities token_ids".split()
)
OPERATORS = {
    "fingerprints": with_edit_classes,
    "surrogates": lambda df: replace_personal_data(df, "key"),
    "bpe": lambda df: round_trip(df, load_codec()),
    "quality": lambda df: classify_quality(df, fit_kneser_ney(df, 2)),
    "languages": lambda df: identify_languages(df, fit_language_filters(df)),
    "repeats": remove_repeated_spans,
    "leaks": lambda df: flag_contamination(df, df.withColumn("item_id", col("doc_id"))),
    "near duplicates": near_duplicate_classes,
}


def make_documents_with_extras(spark, rows, extra_columns=()):
    full_rows = [
        (doc_id, text, "en" if doc_id != 7 else None, None, None)
        for doc_id, text in rows
    ]
    docs_df = make_documents_df(spark, full_rows, SCHEMAS["documents"])
    return docs_df.withColumns(dict.fromkeys(extra_columns, lit("mine")))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory, tokenizers_folder):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_rows = [(100 + n, generate_text(n, 200)) for n in range(20)]
    dirty_rows = [
        (200, replace_random_words(clean_rows[0][1], 0, 3)),
        (201, f"{generate_text('x', 90)} {BENCHMARK_QUESTION}"),
        (202, PII_TEXT),
    ]
    make_documents_with_extras(
        spark, clean_rows + dirty_rows + make_edge_case_rows()
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    make_documents_df(
        spark, [(0, BENCHMARK_QUESTION)], SCHEMAS["benchmark"]
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus, output):
    tokenized_rows = corpus_pipeline.run_pipeline(spark, corpus, output).collect()
    stage_outputs = {
        name: spark.read.parquet(f"{output}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES
    }
    expected_ids = [
        row.doc_id
        for row in spark.read.parquet(f"{corpus}/documents.parquet").collect()
    ]
    dropped_ids_by_stage = [[1, 2, 3], [5, 6, None, 2**63 - 1, 200], [201], [], []]
    for rows, dropped_ids in zip(
        stage_outputs.values(), dropped_ids_by_stage, strict=True
    ):
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert sort_rows(zip(expected_ids)) == sort_rows(row[:1] for row in rows)

    (pseudonymized,) = set(stage_outputs["pii"]) - set(stage_outputs["decontamination"])
    assert (pseudonymized.doc_id, pseudonymized.n_chars) == (
        202,
        len(pseudonymized.text),
    )
    assert not any(word in pseudonymized.text for word in ("Mary", "Smith", "example"))
    (encoded,) = (row for row in tokenized_rows if row.doc_id == 202)
    assert encoded.token_ids == load_codec().encode([pseudonymized.text])[0].as_py()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_input_and_column_name_conflicts(
    spark, corpus, name, stage
):
    docs_df = make_documents_with_extras(
        spark,
        [(1, generate_text(1, 50)), (None, generate_text(2, 50))],
        CONFLICTING_COLUMNS + RESULT_COLUMNS,
    )
    result_df = stage(spark, docs_df, corpus)
    if name == "bpe":
        assert result_df.where("n_tokens = size(token_ids)").count() == 2
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert sort_rows(result_df.collect()) == sort_rows(docs_df.collect())
    empty_result_df = stage(
        spark,
        make_documents_with_extras(spark, [], CONFLICTING_COLUMNS + RESULT_COLUMNS),
        corpus,
    )
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_empty_input_and_column_name_conflicts(
    spark, tokenizers_folder, name
):
    docs_df = make_documents_with_extras(
        spark, [(1, PII_TEXT), (2, PII_TEXT)], CONFLICTING_COLUMNS + RESULT_COLUMNS
    )
    result_df = OPERATORS[name](docs_df)
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert [
        {row[column] for column in CONFLICTING_COLUMNS} for row in result_df.collect()
    ] == [{"mine"}] * 2
    assert OPERATORS[name](make_documents_with_extras(spark, [])).collect() == []
