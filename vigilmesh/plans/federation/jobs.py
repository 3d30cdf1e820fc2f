"""Coordinator jobs that validate, aggregate and monitor client messages across runs."""

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.functions.sql import aliased_columns
from vigilmesh.operators.averaging import with_divergence
from vigilmesh.operators.client_messages import (
    GLOBAL_MODEL_SCHEMA,
    MODEL_KEY,
    ROUND_KEY,
    ROUND_METRICS_SCHEMA,
    SENDER_KEY,
    get_latest_updates,
    aggregate_global_models,
    explode_model_tensors,
    compute_round_metrics,
    with_update_error,
)
from vigilmesh.operators.lookups import lookup_join
from vigilmesh.session import checkpoint, new_scratch_dir, run_concurrently
from vigilmesh.sources.tables import read_table
from vigilmesh.sources.versioned import KeyedTable

# Mean accuracies within this tolerance differ only due to floating-point summation order.
_ROUNDING_TOLERANCE = "1e-12"


def validate_client_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each update a status: its first validation error, ``superseded`` or ``accepted``.

    Architecture, shapes, values and row count are checked in that order. An invalid update never
    supersedes a valid one. Only accepted updates count towards the average.
    """
    updates_df = checkpoint(
        _read_validated_updates(spark, tables)
        .groupBy("update_id", *SENDER_KEY, "fault")
        .agg(*aliased_columns(copies="count(*)"))
    )
    resubmissions_df = (
        updates_df.where("fault IS NULL")
        .groupBy(*SENDER_KEY)
        .agg(*aliased_columns(last_valid="max(update_id)", versions="count(*)"))
        .where("versions > 1")
    )
    return lookup_join(updates_df, resubmissions_df, SENDER_KEY, "left").selectExpr(
        "update_id",
        *SENDER_KEY,
        "copies",
        "coalesce(fault, IF(update_id < last_valid, 'superseded', 'accepted')) AS status",
    )


def aggregate_client_updates(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert each round's global model: the average of its valid updates, weighted by training rows.

    Invalid updates are quarantined. Only rounds with a valid update in the input are overwritten in
    the output. Returns one row per parameter of every stored model.
    """
    output = output or new_scratch_dir(spark, "global-models")
    validated_df = _read_validated_updates(spark, tables)
    model_table = global_model_table(spark, output)
    quarantine_table = KeyedTable(
        spark, f"{output}/invalid_updates", ["update_id"], snapshot_every=None
    )
    invalid_df = validated_df.where("fault IS NOT NULL").dropDuplicates(["update_id"])
    run_concurrently(
        spark,
        lambda: model_table.upsert(
            aggregate_global_models(
                get_latest_updates(validated_df.where("fault IS NULL"))
            )
        ),
        lambda: quarantine_table.upsert(invalid_df),
    )
    return explode_model_tensors(model_table.read()).selectExpr(
        *MODEL_KEY,
        "tensor_no",
        "posexplode(params) AS (pos, param)",
        "n_clients",
        "n_examples",
    )


def aggregate_client_evaluations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate client evaluation reports into per-round accuracy and loss, and upsert them.

    Each client's latest report is used, regardless of its contents. Accuracy is an unweighted mean
    and loss is weighted by test rows; non-finite values are skipped. Returns the full stored
    history.
    """
    history_table = round_history_table(
        spark, output or new_scratch_dir(spark, "round-history")
    )
    history_table.upsert(
        compute_round_metrics(read_table(spark, tables, "client_evaluations"))
    )
    return history_table.read()


def client_update_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each accepted update's divergence from its round's average, to detect outliers.

    A large distance or low cosine similarity suggests unusual data or a poisoned client. ``weight``
    shows how much the update contributes to the average.
    """
    accepted_df = checkpoint(
        get_latest_updates(
            _read_validated_updates(spark, tables).where("fault IS NULL")
        )
    )
    return with_divergence(accepted_df, MODEL_KEY).selectExpr(
        *SENDER_KEY, "update_id", "weight", "distance", "cosine"
    )


def round_participation(spark: SparkSession, tables: str) -> DataFrame:
    """Count the clients that trained, evaluated, resubmitted or were inactive in each round.

    A run's members are all clients that sent a message in any of its rounds. Both valid and invalid
    messages count, but a duplicate of the same message is not a resubmission.
    """
    updates_df = read_table(spark, tables, "client_updates").selectExpr(
        *SENDER_KEY, "update_id"
    )
    reports_df = read_table(spark, tables, "client_evaluations").selectExpr(
        *SENDER_KEY, "report_id"
    )
    messages_df = updates_df.unionByName(reports_df, allowMissingColumns=True)
    member_counts_df = messages_df.groupBy("run_id").agg(
        *aliased_columns(n_members="count(DISTINCT client_id)")
    )
    client_activity_df = messages_df.groupBy(*SENDER_KEY).agg(
        *aliased_columns(
            trained="count(update_id) > 0",
            evaluated="count(report_id) > 0",
            resent="min(update_id) < max(update_id)",
        )
    )
    round_counts_df = client_activity_df.groupBy(*ROUND_KEY).agg(
        *aliased_columns(
            n_active="count(*)",
            n_trained="count_if(trained)",
            n_evaluated="count_if(evaluated)",
            n_both="count_if(trained AND evaluated)",
            n_resent="count_if(resent)",
        )
    )
    return round_counts_df.join(member_counts_df, "run_id").selectExpr(
        *ROUND_KEY,
        "n_members",
        "n_trained",
        "n_evaluated",
        "n_both",
        "n_members - n_active AS n_silent",
        "n_resent",
    )


def run_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Find each run's best round and count the rounds in which its accuracy dropped.

    Use this to decide which saved model to deploy and whether more rounds would help. Rounds
    without an accuracy are skipped, and ties resolve to the earliest round.
    """
    round_metrics_df = compute_round_metrics(
        read_table(spark, tables, "client_evaluations")
    )
    return (
        round_metrics_df.where("accuracy IS NOT NULL")
        .selectExpr(
            "*",
            "lag(accuracy) OVER (PARTITION BY run_id ORDER BY round_no) AS previous",
            "max(accuracy) OVER (PARTITION BY run_id) AS best",
        )
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                n_rounds="count(*)",
                first_accuracy="min_by(accuracy, round_no)",
                last_accuracy="max_by(accuracy, round_no)",
                best_accuracy="max(accuracy)",
                best_round=f"min(IF(best - accuracy <= {_ROUNDING_TOLERANCE}, round_no, NULL))",
                n_setbacks=f"count_if(previous - accuracy > {_ROUNDING_TOLERANCE})",
            )
        )
    )


def global_model_table(spark: SparkSession, output: str) -> KeyedTable:
    path = f"{output}/global_models"
    return KeyedTable(spark, path, ROUND_KEY, GLOBAL_MODEL_SCHEMA, snapshot_every=None)


def round_history_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/round_history", ROUND_KEY, ROUND_METRICS_SCHEMA)


def _read_validated_updates(spark: SparkSession, tables: str) -> DataFrame:
    return with_update_error(read_table(spark, tables, "client_updates"))
