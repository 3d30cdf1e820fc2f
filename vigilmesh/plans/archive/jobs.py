"""Jobs that write run artifacts safely and validate them on read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.domain import CLASSES
from vigilmesh.functions.classes import (
    N_CLASSES,
    accuracy,
    class_name,
    column_total,
    f1_score,
    sum_matrices,
)
from vigilmesh.functions.sql import array_of, literal, aliased_columns
from vigilmesh.operators.client_messages import SENDER_KEY, compute_round_metrics
from vigilmesh.operators.metrics import build_confusion_matrices, explode_matrix_rows
from vigilmesh.operators.result_files import stored_histories, stored_matrices
from vigilmesh.plans.evaluation.logged_outputs import read_logged_predictions
from vigilmesh.plans.inputs import load_saved_networks
from vigilmesh.session import checkpoint, new_scratch_dir, run_concurrently
from vigilmesh.sources.confusion_files import ConfusionMatrixStore
from vigilmesh.sources.models import ModelStore
from vigilmesh.sources.tables import read_table, write_table
from vigilmesh.sources.text_files import read_result_files
from vigilmesh.sources.versioned import KeyedTable


def model_checkpoint_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save every round of ``model_params`` to a model store and return the reloaded tensors.

    The last round is saved twice to simulate a restart, which must not create a duplicate.
    """
    store = ModelStore(
        spark, f"{output or new_scratch_dir(spark, 'model-store')}/models"
    )
    networks = load_saved_networks(spark, tables)
    run_concurrently(
        spark, *(partial(store.save, r, network) for r, network in networks.items())
    )
    store.save(max(networks), networks[max(networks)])
    return store.tensors()


def confusion_file_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest round's confusion matrix into one file per run and client.

    The upsert is idempotent and accepts rounds in any order. Returns all stored matrices.
    """
    store = ConfusionMatrixStore(
        spark, f"{output or new_scratch_dir(spark, 'confusion')}/confusion"
    )
    store.upsert(
        build_confusion_matrices(read_logged_predictions(spark, tables), SENDER_KEY)
    )
    return store.read()


def write_accuracy_histories(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each run's accuracies and round numbers as JSON, and return the stored histories.

    Rounds without an accuracy are omitted, so the round numbers are needed to show gaps. Writing a
    run again replaces its history.
    """
    output = output or new_scratch_dir(spark, "histories")
    entries_expr = (
        "collect_list(IF(accuracy IS NULL, NULL, struct(round_no, accuracy)))"
    )
    histories_df = (
        compute_round_metrics(read_table(spark, tables, "client_evaluations"))
        .groupBy("run_id")
        .agg(*aliased_columns(entries=f"sort_array({entries_expr})"))
        .selectExpr(
            "run_id", "entries.round_no AS rounds", "entries.accuracy AS history"
        )
    )
    history_table = KeyedTable(
        spark, f"{output}/histories", ["run_id"], histories_df.schema, "json"
    )
    history_table.upsert(histories_df)
    return history_table.read()


def read_accuracy_histories(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return archived accuracies by run and round, and report runs without a readable history.

    A history is a JSON array of numbers whose first entry is round 1.
    """
    output = output or new_scratch_dir(spark, "history-problems")
    histories_df = checkpoint(
        stored_histories(read_table(spark, tables, "result_files"))
    )
    problems_df = histories_df.where("problem IS NOT NULL").drop("history")
    write_table(problems_df, f"{output}/history_problems")
    return histories_df.selectExpr(
        "run_id", "posexplode(history) AS (earlier, accuracy)"
    ).selectExpr("run_id", "earlier + 1 AS round_no", "accuracy")


def client_class_accuracy_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute per-class accuracy from each archived confusion matrix, and report unreadable files.

    A matrix is five JSON arrays of five counts, one array per actual class. Returns one row per
    run, client and class.
    """
    output = output or new_scratch_dir(spark, "matrix-problems")
    return _class_accuracies(read_table(spark, tables, "result_files"), output)


def run_folder_report(spark: SparkSession, runs: str, output: str) -> DataFrame:
    """Compute per-class accuracy from the confusion matrix files of each run under ``runs``."""
    return _class_accuracies(read_result_files(spark, runs), output)


def archived_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each archived run's accuracy, macro F1 and never-predicted classes.

    The readable matrices of a run's clients are summed. Accuracy alone would favour a run that
    ignores rare attacks. ``n`` is null on 64-bit overflow.
    """
    matrix_total_expr = (
        "aggregate(flatten(matrix), 0L, (so_far, n) -> try_add(so_far, n))"
    )
    run_total_expr = "IF(count(total) = count(*), try_sum(total), NULL)"
    run_totals_df = (
        stored_matrices(read_table(spark, tables, "result_files"))
        .where("matrix IS NOT NULL")
        .selectExpr("*", f"{matrix_total_expr} AS total")
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                n_clients="count(*)", n=run_total_expr, matrix=sum_matrices("matrix")
            )
        )
    )
    f1_sum_expr = " + ".join(f1_score("matrix", code) for code in range(N_CLASSES))
    never_predicted_expr = array_of(
        f"IF({column_total('matrix', code)} = 0, {literal(name)}, NULL)"
        for code, name in enumerate(CLASSES)
    )
    return run_totals_df.selectExpr(
        "run_id",
        "n_clients",
        "n",
        f"{accuracy('matrix')} AS accuracy",
        f"({f1_sum_expr}) / {N_CLASSES} AS macro_f1",
        f"array_compact({never_predicted_expr}) AS never_predicted",
    )


def _class_accuracies(files_df: DataFrame, output: str) -> DataFrame:
    matrices_df = checkpoint(stored_matrices(files_df))
    write_table(
        matrices_df.where("matrix IS NULL").drop("matrix"), f"{output}/matrix_problems"
    )
    return explode_matrix_rows(matrices_df.where("matrix IS NOT NULL")).selectExpr(
        "run_id",
        "client_id",
        "actual",
        f"{class_name('actual')} AS category",
        "predicted_counts",
        "support",
        "class_accuracy",
    )
