from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.awkward_tables import make_edge_case_rows, write_fixed_tables, write_table
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows
from vigilmesh.errors import InputError, UnmappedLabelsError
from vigilmesh.operators.features import FeatureState
from vigilmesh.operators.taxonomy import STANDARD_TAXONOMY
from vigilmesh.operators.vocabulary import Vocabulary
from vigilmesh.plans.ingest.jobs import validate_connection_files
from vigilmesh.plans.inputs import read_taxonomy, read_valid_connections
from vigilmesh.plans.preparation import jobs
from vigilmesh.plans.preparation.daily_scaler import incremental_scaler_merge
from vigilmesh.sources.models import load_state
from vigilmesh.sources.versioned import VersionedTable


def test_standard_taxonomy_matches_input_tables(spark, small_tables):
    assert read_taxonomy(spark, small_tables) == STANDARD_TAXONOMY


@pytest.mark.parametrize("features", [["a", "b"], ["a", "b", "text"]])
def test_scaling_uses_population_stddev_and_only_centers_constant_features(
    spark, features
):
    records_df = spark.sql(
        "VALUES (1, 7, 'x', FALSE), (2, 7, 'x', FALSE), (5, 7, 'x', FALSE), (5, 9, 'a', TRUE)"
        " AS records(a, b, text, is_test)"
    )
    scaled_df = (
        FeatureState.fit(records_df, features)
        .transform(records_df)
        .select("a", "b", "features")
    )
    expected = [
        (1, 7, [-0.980581, 0, 0]),
        (2, 7, [-0.392232, 0, 0]),
        (5, 7, [1.372813, 0, 0]),
        (5, 9, [1.372813, 2, -1]),
    ]
    assert_rows_equal(
        scaled_df, [(a, b, z[: len(features)]) for a, b, z in expected], tolerance=1e-5
    )


@pytest.mark.parametrize("rows", [0, 1])
def test_fit_requires_training_records(spark, rows):
    records_df = spark.range(rows).selectExpr("id", "'x' AS text", "TRUE AS is_test")
    with pytest.raises(ValueError, match="no training records"):
        FeatureState.fit(records_df, ["id", "text"])


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_vocabulary_round_trips_and_rejects_unseen_values(request, session):
    session = request.getfixturevalue(session)
    words_df = session.sql("VALUES ('b'), ('B'), (''), (NULL), ('b') AS words(word)")
    vocabulary = Vocabulary.fit(words_df, ["word"])
    encoded_df = vocabulary.encode(words_df)
    assert_rows_equal(encoded_df, [(2,), (1,), (0,), (None,), (2,)])
    assert_rows_equal(vocabulary.decode(encoded_df), to_sorted_rows(words_df))
    with pytest.raises(PySparkException, match="unseen value in word: c"):
        vocabulary.encode(session.sql("SELECT 'c' AS word")).collect()


def test_saved_state_reproduces_prepared_datasets(spark, awkward_tables, output):
    prepared_df = jobs.prepare_datasets(spark, awkward_tables, output).select(
        "record_id", "features"
    )
    state = load_state(spark, f"{output}/state")
    reproduced_df = state.transform(read_valid_connections(spark, awkward_tables))
    valid_rows = to_sorted_rows(prepared_df)
    assert to_sorted_rows(reproduced_df.select("record_id", "features")) == valid_rows

    rejected_rows = to_sorted_rows(
        spark.read.parquet(f"{output}/unusable").select("record_id", "reason")
    )
    assert {reason for _, reason in rejected_rows} == {
        "incomplete_features",
        "unmapped_label",
    }
    all_record_ids = sorted(row[0] for row in make_edge_case_rows()["connections"])
    assert sorted(row[0] for row in valid_rows + rejected_rows) == all_record_ids


def test_strict_mode_reports_sorted_unmapped_labels(spark, awkward_tables):
    with pytest.raises(UnmappedLabelsError, match=r"file \d+ holds") as exc_info:
        validate_connection_files(spark, awkward_tables, strict=True)
    assert exc_info.value.labels[:3] == ["", "Normal", "zzz"]
    with pytest.raises(UnmappedLabelsError, match="the train set") as exc_info:
        jobs.unmapped_labels(spark, awkward_tables, strict=True)
    *labels, last_label = exc_info.value.labels
    assert labels == sorted(labels) and " smurf" in labels and last_label is None


def test_strict_mode_error_includes_path_to_full_label_list(spark, tmp_path):
    *leading_fields, _, difficulty = make_edge_case_rows()["connections"][0]
    write_fixed_tables(tmp_path)
    write_table(
        tmp_path,
        "connections",
        [(*leading_fields, f"new{n:03}", difficulty) for n in range(150)],
    )
    with pytest.raises(
        UnmappedLabelsError, match="150 labels .* and 50 more"
    ) as exc_info:
        jobs.unmapped_labels(spark, str(tmp_path), strict=True)
    labels_df = spark.read.parquet(exc_info.value.listing).select("place", "label")
    assert_rows_equal(labels_df, [(n + 1, f"new{n:03}") for n in range(150)])


def test_vocabulary_refresh_is_idempotent_and_keeps_previous_version(
    spark, awkward_tables, output
):
    first_result = to_sorted_rows(
        jobs.vocabulary_refresh(spark, awkward_tables, output)
    )
    assert (
        to_sorted_rows(jobs.vocabulary_refresh(spark, awkward_tables, output))
        == first_result
    )
    assert_rows_equal(
        VersionedTable(spark, f"{output}/vocabularies").read(),
        [
            (name, val, old_code, 0)
            for name, val, old_code, _, _ in first_result
            if old_code is not None
        ]
        + [(name, val, new_code, 1) for name, val, _, new_code, _ in first_result],
    )


def test_scaler_merge_handles_out_of_order_replayed_and_corrected_days(
    spark, awkward_tables, tmp_path
):
    dated_rows = [row for row in make_edge_case_rows()["connections"] if row[3]]
    target_day_rows = [row for row in dated_rows if row[3].date() == date(2026, 2, 18)]
    other_day_rows = [row for row in dated_rows if row[3].date() != date(2026, 2, 18)]
    for index, batch in enumerate(
        [target_day_rows[:9], other_day_rows, target_day_rows, target_day_rows]
    ):
        folder = tmp_path / f"delivery-{index}"
        write_fixed_tables(folder)
        write_table(folder, "connections", batch)
        scalers_df = incremental_scaler_merge(
            spark, str(folder), str(tmp_path / "state")
        )
    assert_matches_sql(scalers_df, "incremental_scaler_merge", awkward_tables)


def test_late_record_is_merged_once_without_overwriting_its_day(
    spark, awkward_tables, tmp_path
):
    valid_df = (
        read_valid_connections(spark, awkward_tables).where("NOT is_test").dropna()
    )
    record = tuple(valid_df.drop("category", "class_code").first())

    def merge(n_copies, **options):
        write_fixed_tables(tmp_path / str(n_copies))
        write_table(tmp_path / str(n_copies), "connections", [record] * n_copies)
        folders = (str(tmp_path / name) for name in (str(n_copies), "state"))
        return {
            row.n
            for row in incremental_scaler_merge(spark, *folders, **options).collect()
        }

    assert merge(100) == {100}
    with pytest.raises(InputError, match="would lose records"):
        merge(1)
    assert merge(1, delivery="late") == merge(1, delivery="late") == {101}
    days = (str(record[3].date()),)
    assert merge(7, days=days) == merge(1, delivery="late") == {7}
    assert merge(0, days=days) == set()
