"""Incrementally update global models and round metrics from streams of client messages.

A new message can supersede an old one, and subtracting the old one from a running sum would
introduce rounding errors that depend on arrival order. Instead, each round's clients are bucketed
into small cohorts by id range. A batch recomputes partial aggregates for only the affected
cohorts, from their logged messages, and then combines the aggregates of all cohorts in those
rounds.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.operators.averaging import federated_average
from vigilmesh.operators.client_messages import (
    ROUND_KEY,
    get_latest_updates,
    aggregate_global_models,
    metrics_from_sums,
    explode_model_tensors,
    aggregate_report_sums,
    with_update_error,
)
from vigilmesh.plans.federation.jobs import global_model_table, round_history_table
from vigilmesh.session import checkpoint, new_scratch_dir
from vigilmesh.streaming.batch_log import BatchLog
from vigilmesh.streaming.runner import (
    RATE_LIMITED_TRIGGER,
    Pace,
    read_stream,
    run_stream,
)

CLIENTS_PER_COHORT = 64
_COHORT = f"coalesce(client_id DIV {CLIENTS_PER_COHORT}, 0) AS cohort"
_COHORT_KEY = (*ROUND_KEY, "cohort")


def stream_federated_average(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    pace: Pace = RATE_LIMITED_TRIGGER,
) -> DataFrame:
    """Maintain the global model for each round and return one row per tensor.

    Invalid updates are quarantined in the ``update_log`` partitions other than ``status=valid``.
    """
    output = output or new_scratch_dir(spark, "model-stream")
    updates_df = with_update_error(
        read_stream(spark, tables, "client_updates", pace)
    ).selectExpr("* EXCEPT (fault)", "coalesce(fault, 'valid') AS status")

    def average_cohorts(logged_df: DataFrame) -> DataFrame:
        latest_df = get_latest_updates(logged_df.where("status = 'valid'")).selectExpr(
            "*", _COHORT
        )
        return federated_average(latest_df, [*_COHORT_KEY, "arch"])

    update_cohort_sums = _make_cohort_aggregator(
        updates_df, average_cohorts, f"{output}/update_log", ["status"]
    )
    model_table = global_model_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        model_table.upsert(
            aggregate_global_models(update_cohort_sums(batch_df, batch_no)), batch_no
        )

    run_stream(updates_df, process_batch, output, pace)
    return explode_model_tensors(model_table.read())


def stream_round_metrics(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    pace: Pace = RATE_LIMITED_TRIGGER,
) -> DataFrame:
    """Maintain the history of global accuracy and loss per round."""
    output = output or new_scratch_dir(spark, "history-stream")
    reports_df = read_stream(spark, tables, "client_evaluations", pace)
    update_cohort_sums = _make_cohort_aggregator(
        reports_df,
        lambda logged_df: aggregate_report_sums(logged_df, _COHORT_KEY),
        f"{output}/report_log",
    )
    history_table = round_history_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        history_table.upsert(
            metrics_from_sums(update_cohort_sums(batch_df, batch_no)), batch_no
        )

    run_stream(reports_df, process_batch, output, pace)
    return history_table.read().drop("n_accuracies")


def _make_cohort_aggregator(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    folder: str,
    partition_by: Sequence[str] = (),
) -> Callable[[DataFrame, int], DataFrame]:
    """Build a function that logs a batch and returns all cohort sums for the affected rounds."""
    spark = stream_df.sparkSession
    messages_df = stream_df.selectExpr("*", _COHORT)
    message_log = BatchLog(spark, folder, _COHORT_KEY, messages_df.schema, partition_by)
    sums_log = BatchLog(
        spark, f"{folder}/cohorts", ROUND_KEY, aggregate(messages_df).schema
    )

    def update_cohort_sums(batch_df: DataFrame, batch_no: int) -> DataFrame:
        updated_sums_df = aggregate(
            message_log.append_and_recall(batch_df.selectExpr("*", _COHORT), batch_no)
        )
        return sums_log.carry_forward(checkpoint(updated_sums_df), batch_no, "cohort")

    return update_cohort_sums
