"""Tests for the physical plan properties that determine performance on large tables."""

import re
from functools import partial

import pytest

from tests.work import measured
from vigilmesh.operators.lookups import make_deduplicator
from vigilmesh.operators.ordering import with_position, with_shuffled_position
from vigilmesh.plans.evaluation.logged_outputs import (
    classification_report,
    predict_classes,
)
from vigilmesh.plans.federation.jobs import round_participation, run_progress
from vigilmesh.plans.logins.log import (
    login_preview,
    login_value_counts,
    stable_holdout_split,
)
from vigilmesh.plans.preparation.daily_scaler import records_of_days
from vigilmesh.plans.preparation.jobs import (
    attack_category_counts,
    class_weights,
    prepare_datasets,
)
from vigilmesh.plans.profiling.jobs import top_values
from vigilmesh.plans.scoring.jobs import network_logits
from vigilmesh.sources.text_files import read_lines


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(job) -> str:
        job(spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (predict_classes, 0),
        (stable_holdout_split, 0),
        (login_preview, 0),
        (classification_report, 1),
    ],
)
def test_no_unnecessary_shuffles(plan_of, job, shuffles):
    assert steps(plan_of(job), "Exchange") == shuffles


def test_ranking_shuffles_rows_once(spark):
    df = spark.range(20_000).selectExpr("id % 3 AS side", "-id AS rank_by")
    with measured(spark) as metrics:
        with_position(df, ["rank_by"], ["side"]).collect()
    assert 20_000 <= metrics["shuffled"] < 20_200


def test_random_order_does_not_shuffle_sort_keys_or_per_partition_counts(spark):
    df = spark.range(100_000, numPartitions=40).selectExpr("id % 2 AS side", "id")
    with measured(spark) as metrics:
        with_shuffled_position(df, ["id"], 1, ["side"]).toArrow()
    assert 100_000 <= metrics["shuffled"] < 110_000
    assert metrics["shuffled_bytes"] < 12 * 100_000


def test_random_order_partition_count_scales_with_row_count(spark):
    session = spark.newSession()
    session.conf.set("spark.vigilmesh.sortRows", 10)
    ordered_dfs = [
        with_shuffled_position(session.range(n), ["id"], 1) for n in (0, 100, 400)
    ]
    assert [df.rdd.getNumPartitions() for df in ordered_dfs[1:]] == [10, 40]
    assert ordered_dfs[0].isEmpty()


def test_row_numbering_does_not_broadcast(plan_of):
    plan = plan_of(login_value_counts)
    assert [
        steps(plan, operator) for operator in ("BroadcastExchange", "ShuffledHashJoin")
    ] == [0, 1]


def test_ranking_broadcasts_offsets_only_below_size_threshold(cramped, capsys):
    with_position(cramped.range(100), ["id"]).explain("formatted")
    plan = capsys.readouterr().out
    assert steps(plan, "SortMergeJoin") == 1


def test_deduplication_shuffles_only_duplicate_rows(spark):
    ids_df = spark.range(5010, numPartitions=spark.sparkContext.defaultParallelism)
    df = ids_df.selectExpr("nullif(id % 5000, 3) AS line_no", "'text' AS line")
    deduplicate = make_deduplicator(df, ["line_no"])
    with measured(spark) as metrics:
        assert len(deduplicate(df).collect()) == 5000
    assert metrics["shuffled"] <= 20


def test_raw_files_are_read_once_without_shuffling_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("line\n" * 5000)
    with measured(spark) as metrics:
        lines_df = read_lines(spark, str(tmp_path))
        (tmp_path / "a.csv").write_text("")
        assert len(lines_df.collect()) == 5000
    assert metrics["shuffled"] < 20


def test_prepare_datasets_scans_input_twice(spark, small_tables, output):
    n_records = spark.read.parquet(f"{small_tables}/connections.parquet").count()
    with measured(spark) as metrics:
        prepare_datasets(spark, small_tables, output)
    assert 2 * n_records <= metrics["read"] < 2.2 * n_records


def test_date_filter_is_pushed_down(plan_of):
    plan = plan_of(partial(records_of_days, days=("2026-02-18",)))
    assert "GreaterThanOrEqual(captured_at,2026-02-18T00:00)" in plan
    assert "LessThan(captured_at,2026-02-19T00:00)" in plan


def test_scoring_uses_one_scan_and_one_arrow_udf(plan_of):
    plan = plan_of(network_logits)
    assert [
        steps(plan, operator) for operator in ("Scan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(is_test,true)" in plan_of(class_weights)
    assert "struct<is_test:boolean,label:string>" in plan_of(attack_category_counts)
    assert "tensors" not in plan_of(round_participation)


@pytest.mark.parametrize("job", [top_values, run_progress])
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))
