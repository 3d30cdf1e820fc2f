"""Evaluation metrics computed from the raw logits logged during test passes.

An evaluation is one client's test pass in one round of one run. Rows without a valid label or
without five finite logits are ignored.
"""

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.domain import EVALUATION_WEIGHTS
from vigilmesh.functions.classes import class_name, cross_entropy, predicted_class
from vigilmesh.operators.client_messages import ROUND_KEY, SENDER_KEY
from vigilmesh.operators.metrics import (
    compute_detection_metrics,
    class_report,
    build_confusion_matrices,
    is_valid_output,
    explode_matrix_cells,
    mean_losses,
    filter_valid_outputs,
    with_accuracy,
)
from vigilmesh.operators.splits import assign_batches
from vigilmesh.sources.tables import read_table

_LOSS = f"{cross_entropy('logits', 'actual')} AS loss"


def predict_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each logged output's predicted class, correctness flag and cross-entropy loss.

    Ties between logits resolve to the first class. Sort by loss to find the most confident
    misclassifications.
    """
    return read_logged_predictions(spark, tables).selectExpr(
        "output_id",
        "predicted",
        f"{class_name('predicted')} AS predicted_label",
        f"{class_name('actual')} AS actual_label",
        "predicted = actual AS correct",
        _LOSS,
    )


def evaluation_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute overall and per-class accuracy for every evaluation.

    Evaluations without valid rows are kept with null accuracy, so broken test passes stay visible.
    A class without outputs scores 0.
    """
    outputs_df = read_table(spark, tables, "eval_outputs").selectExpr(
        *SENDER_KEY,
        f"IF({is_valid_output()}, label, NULL) AS actual",
        f"{predicted_class('logits')} AS predicted",
    )
    return with_accuracy(build_confusion_matrices(outputs_df, SENDER_KEY)).drop(
        "matrix"
    )


def confusion_matrices(spark: SparkSession, tables: str) -> DataFrame:
    """Return all 25 cells of each evaluation's confusion matrix.

    Empty cells are filled with 0, so matrices can be plotted or compared directly.
    """
    return explode_matrix_cells(
        build_confusion_matrices(read_logged_predictions(spark, tables), SENDER_KEY)
    )


def cross_entropy_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each evaluation's weighted and unweighted loss, both batched and unbatched.

    Batched losses use batches of 32 in log order, matching what a client reports. Use the unbatched
    losses for comparisons, since they do not depend on row order.
    """
    losses_df = read_logged_predictions(spark, tables).selectExpr(
        *SENDER_KEY, "output_id", "actual", _LOSS
    )
    batched_df = assign_batches(losses_df, ["output_id"], by=SENDER_KEY)
    return mean_losses(batched_df, EVALUATION_WEIGHTS, by=SENDER_KEY)


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-class and average precision, recall and F1 for each run and round.

    Outputs are pooled across a round's clients. Classes that are neither present nor predicted are
    omitted, and undefined ratios are reported as 0.
    """
    return class_report(
        build_confusion_matrices(read_logged_predictions(spark, tables), ROUND_KEY)
    )


def attack_alarm_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each round's model as a binary classifier of attack versus normal traffic.

    Predicting the wrong attack class still counts as a detection. The two rates are measured at the
    model's own decision threshold, while ROC AUC covers all thresholds.
    """
    return compute_detection_metrics(read_logged_predictions(spark, tables), ROUND_KEY)


def read_logged_predictions(spark: SparkSession, tables: str) -> DataFrame:
    return filter_valid_outputs(read_table(spark, tables, "eval_outputs"))
