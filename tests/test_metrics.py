"""Check metrics and federated averaging against hand-computed values."""

import pytest

from tests.compare import assert_rows_equal
from vigilmesh.domain import EVALUATION_WEIGHTS
from vigilmesh.functions.classes import cross_entropy
from vigilmesh.functions.sql import literal
from vigilmesh.operators.averaging import federated_average
from vigilmesh.operators.metrics import (
    compute_detection_metrics,
    class_report,
    build_confusion_matrices,
    mean_losses,
    filter_valid_outputs,
    with_accuracy,
)
from vigilmesh.session import create_local_dataframe


@pytest.fixture(scope="module")
def scored(spark):
    outputs = [
        (0, [2, 0, 0, 0, 0], 0),
        (1, [0, 1, 0, 0, 0], 1),
        (2, [0, 1, 0, 0, 0], 4),
        (3, [1, 1, 0, 0, 0], 1),
        (4, [0, 0, 3, 0, 0], 2),
    ]
    return filter_valid_outputs(
        create_local_dataframe(spark, outputs, "id int, logits array<float>, label int")
    )


def test_accuracy_breaks_ties_by_lowest_class_index(scored):
    metrics_df = with_accuracy(build_confusion_matrices(scored)).drop("matrix")
    assert_rows_equal(metrics_df, [(5, 3, 0.6, [1.0, 0.5, 1.0, 0.0, 0.0])])


def test_losses_by_batch_and_overall(scored):
    loss_expr = cross_entropy("logits", "actual")
    batched_df = scored.selectExpr(
        "actual", "id DIV 2 AS batch_no", f"{loss_expr} AS loss"
    )
    expected = (5, 3, 0.932984, 0.789686, 1.894082, 0.911301)
    assert_rows_equal(
        mean_losses(batched_df, EVALUATION_WEIGHTS), [expected], tolerance=1e-6
    )


def test_roc_auc_gives_ties_half_credit(scored):
    assert_rows_equal(
        compute_detection_metrics(scored), [(3, 2, 2 / 3, 1 / 2, 4.5 / 6)]
    )


def test_class_report_omits_absent_classes(spark):
    matrix_df = spark.range(1).selectExpr(
        f"{literal([[3, 1, 0], [2, 0, 0], [0, 0, 0]])} AS matrix"
    )
    assert_rows_equal(
        class_report(matrix_df, ["a", "b", "c"]),
        [
            ("a", 0.6, 0.75, 2 / 3, 4),
            ("b", 0.0, 0.0, 0.0, 2),
            ("accuracy", 0.5, 0.5, 0.5, 6),
            ("macro avg", 0.3, 0.375, 1 / 3, 6),
            ("weighted avg", 0.4, 0.5, 4 / 9, 6),
        ],
    )


def test_federated_average_tolerates_example_count_overflow(spark):
    rows = [(1, [1.0], 2**62), (1, [3.0], 2**62)]
    updates_df = create_local_dataframe(
        spark, rows, "model int, params array<float>, n_examples bigint"
    )
    assert_rows_equal(
        federated_average(updates_df, ["model"]).drop("weight"), [(1, [2.0], 2, None)]
    )


def test_federated_average_weights_by_example_count_and_preserves_identical_vectors(
    spark,
):
    shared_params = [index / 8 for index in range(70)]
    updates_df = create_local_dataframe(
        spark,
        [(1, [1.0], 1), (1, [5.0], 3), (2, shared_params, 7), (2, shared_params, 1000)],
        "model int, params array<float>, n_examples bigint",
    )
    expected = [(1, [4.0], 2, 4, 4.0), (2, shared_params, 2, 1007, 1007.0)]
    assert_rows_equal(federated_average(updates_df, ["model"]), expected, 0)
