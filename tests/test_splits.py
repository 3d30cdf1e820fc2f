import math

import pandas as pd
import pytest

from tests.compare import EXPECTED_SQL, assert_rows_equal, to_sorted_rows, run_sql
from vigilmesh.operators.splits import (
    assign_batches,
    client_records,
    exact_holdout,
    partition_by_class,
    partition_by_position,
    partition_uniformly,
    stable_holdout,
)
from vigilmesh.plans.logins.log import holdout_split, stable_holdout_split
from vigilmesh.plans.partitioning.jobs import (
    shuffled_training_batches,
    uniform_partition,
)


def assert_independent_of_groups(
    is_selected: pd.Series, groups: pd.Series, fraction: float
) -> None:
    """Assert that each large group has roughly the expected fraction of selected rows."""
    for _, group in is_selected.groupby(groups, observed=True):
        if len(group) >= 200:
            assert abs(group.sum() - fraction * len(group)) <= 2.5 * math.sqrt(
                len(group)
            )


@pytest.mark.parametrize(
    ("n", "held_out"), [(0, 0), (1, 1), (10, 3), (11, 4), (300_001, 90_001)]
)
def test_exact_holdout_rounds_up(spark, n, held_out):
    assert exact_holdout(spark.range(n), ["id"]).where("is_test").count() == held_out


def test_exact_holdout_requires_unique_ids(spark):
    with pytest.raises(ValueError, match="not unique"):
        exact_holdout(spark.range(10).selectExpr("0L AS id"), ["id"])


@pytest.mark.parametrize("job", [holdout_split, stable_holdout_split])
def test_holdouts_are_independent_of_row_position_and_content(spark, tables, job):
    log = run_sql("SELECT * FROM auth_logs", tables).to_pandas()
    split = job(spark, tables).toPandas().merge(log, on="log_id", validate="one_to_one")
    assert len(split) == len(log)
    for groups in (pd.qcut(split.log_id, 10), split.username, split.success):
        assert_independent_of_groups(split.is_test, groups, 0.3)


def test_stable_holdout_preserves_assignments_as_table_grows(spark):
    initial = to_sorted_rows(stable_holdout(spark.range(500), ["id"]))
    extended = to_sorted_rows(stable_holdout(spark.range(5000).repartition(3), ["id"]))
    assert (
        extended[:500]
        == initial
        != to_sorted_rows(stable_holdout(spark.range(500), ["id"], seed=1))
    )


@pytest.mark.parametrize(
    ("n", "sizes"), [(2, [0, 1, 1]), (10, [3, 3, 4]), (9001, [3000, 3000, 3001])]
)
def test_partition_uniformly_matches_partition_by_position(spark, n, sizes):
    assignments = to_sorted_rows(partition_uniformly(spark.range(n), ["id"]))
    assert [sum(client == c for _, client in assignments) for c in range(3)] == sizes
    assert_rows_equal(
        partition_by_position(spark.range(n), ["id"]).drop("position"), assignments
    )


def test_uniform_partition_gives_clients_the_same_distribution(spark, tables):
    assignments = uniform_partition(spark, tables).toPandas()
    assert sorted(assignments.pos) == list(range(len(assignments)))
    for client in range(3):
        for groups in (pd.qcut(assignments.record_id, 10), assignments.category):
            assert_independent_of_groups(assignments.client_id == client, groups, 1 / 3)


def test_custom_class_assignment_is_applied_and_unknown_clients_are_rejected(spark):
    classes_by_client = {7: [0, 2], 9: [2]}
    partitioned = partition_by_class(spark.range(4), classes_by_client, code="id")
    assert_rows_equal(partitioned, [(0, 7), (2, 7), (2, 9)])
    assert_rows_equal(client_records(partitioned, 9, classes_by_client), [(2, 9)])
    for client in (-1, 3):
        with pytest.raises(ValueError, match="no client"):
            client_records(partitioned, client)


def test_assign_batches_orders_by_id_and_keeps_partial_batch(cramped):
    batches = assign_batches(cramped.range(70).repartition(4), ["id"])
    assert_rows_equal(batches, [(i, i // 32, 32 if i < 64 else 6) for i in range(70)])


def test_training_batches_are_full_and_reshuffled(spark, tables):
    batches = shuffled_training_batches(spark, tables).toArrow().to_pandas()
    assignments = run_sql(EXPECTED_SQL["label_skew_partition"], tables).to_pandas()
    for client, client_records in assignments.groupby("client_id"):
        n_full, remainder = divmod(len(client_records), 32)
        rows = batches[batches.client_id == client]
        epochs = rows.pivot(index="record_id", columns="epoch", values="batch_no")
        assert list(epochs.index) == sorted(client_records.record_id) and list(
            epochs.columns
        ) == [1, 2, 3]
        sizes = rows.groupby(["epoch", "batch_no"]).batch_size
        assert (
            sizes.size().tolist() == ([32] * n_full + [remainder] * (remainder > 0)) * 3
        )
        assert (sizes.transform("size") == rows.batch_size).all()
        if len(client_records) >= 3200:
            assert (epochs[1] == epochs[2]).mean() < 0.05
            assert (epochs[1].diff() == 0).mean() < 0.05
