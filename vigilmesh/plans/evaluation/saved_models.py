"""Jobs that evaluate saved global models on the valid test records.

Each job accepts a training run directory as ``model`` and uses that run's feature state and models.
If it is omitted, the models are read from ``model_params``.
"""

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.domain import NORMAL_CLASS
from vigilmesh.functions.classes import predicted_class
from vigilmesh.functions.sql import array_of, aliased_columns
from vigilmesh.operators.evaluation import evaluate_in_batches
from vigilmesh.operators.metrics import explode_matrix_rows
from vigilmesh.operators.result_files import HISTORY_FILE
from vigilmesh.operators.scoring import score, with_logits_per_model
from vigilmesh.plans.inputs import load_final_scoring_inputs, load_scoring_inputs
from vigilmesh.session import new_scratch_dir
from vigilmesh.sources.files import write_json
from vigilmesh.sources.tables import write_table


def evaluate_saved_models(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Compute each saved model's confusion matrix, accuracies and class-weighted batch loss.

    Also writes each round's matrix and the accuracy history as plain JSON arrays.
    """
    output = output or new_scratch_dir(spark, "model-evaluations")
    records_df, feature_state, networks = load_scoring_inputs(
        spark, tables, model=model
    )
    metrics_df = evaluate_in_batches(
        feature_state.transform(records_df.where("is_test")), networks
    )
    evaluations_df = write_table(
        metrics_df.select("round_no", "matrix", "accuracy", "loss"),
        f"{output}/evaluations",
    )

    rows = sorted(evaluations_df.collect())
    for row in rows:
        write_json(spark, f"{output}/confusion_round_{row.round_no}.json", row.matrix)
    write_json(
        spark,
        f"{output}/{HISTORY_FILE}",
        [row.accuracy for row in rows if row.round_no],
    )
    return explode_matrix_rows(evaluations_df).selectExpr(
        "* EXCEPT (accuracy, loss)", "accuracy", "loss"
    )


def attack_detection_rates(
    spark: SparkSession, tables: str, model: str | None = None
) -> DataFrame:
    """Compute the final model's recall per attack, and flag attacks present in the training set.

    High recall for a category can hide an attack that is always missed. ``n_correct`` counts
    predictions of the correct category; ``n_alarms`` counts any prediction other than normal.
    """
    records_df, scored_df = _score_test_records(spark, tables, model)
    counts_df = scored_df.groupBy("label", "category").agg(
        *aliased_columns(
            n="count(*)",
            n_correct="count_if(predicted = class_code)",
            n_alarms=f"count_if(predicted != {NORMAL_CLASS})",
        )
    )
    train_labels_df = (
        records_df.where("NOT is_test").selectExpr("label", "TRUE AS seen").distinct()
    )
    return counts_df.join(train_labels_df, "label", "left").selectExpr(
        "label AS attack",
        "category",
        "seen IS NOT NULL AS in_training",
        "n",
        "n_correct",
        "n_alarms",
        "n_correct / n AS recall",
    )


def site_model_accuracy(
    spark: SparkSession, tables: str, model: str | None = None
) -> DataFrame:
    """Evaluate the final model on each site's test records, to find sites where it underperforms.

    False negatives and false positives are counted separately because they have different costs.
    """
    _, scored_df = _score_test_records(spark, tables, model)
    return scored_df.groupBy("site_id").agg(
        *aliased_columns(
            n="count(*)",
            accuracy="count_if(predicted = class_code) / count(*)",
            n_missed=f"count_if(class_code != {NORMAL_CLASS} AND predicted = {NORMAL_CLASS})",
            n_false_alarms=f"count_if(class_code = {NORMAL_CLASS} AND predicted != {NORMAL_CLASS})",
        )
    )


def prediction_changes(
    spark: SparkSession, tables: str, model: str | None = None
) -> DataFrame:
    """Count the test predictions that changed, were corrected or regressed, by round and category.

    Each saved round is compared with the previous one. Stable accuracy with high prediction churn
    means that the model improves on one class at the expense of another.
    """
    records_df, feature_state, networks = load_scoring_inputs(
        spark, tables, model=model
    )
    logits_df = with_logits_per_model(
        feature_state.transform(records_df.where("is_test")), networks
    )
    transitions_expr = array_of(
        f"struct({r} AS round_no, {predicted_class(f'logits_{r - 1}')} AS earlier, "
        f"{predicted_class(f'logits_{r}')} AS later)"
        for r in networks
        if r - 1 in networks
    )
    typed_transitions_expr = f"CAST({transitions_expr} AS ARRAY<STRUCT<round_no INT, earlier BIGINT, later BIGINT>>)"
    return (
        logits_df.selectExpr(
            "category", "class_code", f"inline({typed_transitions_expr})"
        )
        .groupBy("round_no", "category")
        .agg(
            *aliased_columns(
                n="count(*)",
                n_changed="count_if(earlier != later)",
                n_fixed="count_if(earlier != class_code AND later = class_code)",
                n_broken="count_if(earlier = class_code AND later != class_code)",
            )
        )
    )


def _score_test_records(
    spark: SparkSession, tables: str, model: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return all valid records, and their test subset scored by the final model."""
    records_df, feature_state, network = load_final_scoring_inputs(spark, tables, model)
    return records_df, score(
        feature_state.transform(records_df.where("is_test")), network
    )
