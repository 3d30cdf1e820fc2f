"""Streaming counts. State is a few values per key, and each batch upserts only changed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigilmesh.functions.sql import aliased_columns
from vigilmesh.operators.client_messages import ROUND_KEY
from vigilmesh.operators.metrics import (
    build_confusion_matrices,
    explode_matrix_rows,
    filter_valid_outputs,
)
from vigilmesh.operators.taxonomy import with_category
from vigilmesh.plans.inputs import read_taxonomy
from vigilmesh.plans.logins.log import OUTCOME_COUNTS, with_outcome
from vigilmesh.session import new_scratch_dir
from vigilmesh.sources.versioned import KeyedTable
from vigilmesh.streaming.batch_log import BatchLog
from vigilmesh.streaming.runner import (
    RATE_LIMITED_TRIGGER,
    Pace,
    read_stream,
    run_stream,
)

_HOUR_KEY = ("event_day", "event_hour", "category")
_HOUR_SCHEMA = "event_day date, event_hour int, category string, n bigint"


def stream_hourly_attack_counts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    pace: Pace = RATE_LIMITED_TRIGGER,
) -> DataFrame:
    """Maintain record and distinct site counts per capture hour and attack category.

    Each batch logs its per-site counts and re-aggregates the affected hours. This gives an exact
    distinct count without collecting all of an hour's sites in a single state store entry.
    """
    output = output or new_scratch_dir(spark, "hourly-counts")
    taxonomy = read_taxonomy(spark, tables)
    site_schema = StructType.fromDDL(f"{_HOUR_SCHEMA}, site_id bigint")
    batch_log = BatchLog(spark, f"{output}/site_counts", _HOUR_KEY, site_schema)
    hourly_table = KeyedTable(
        spark, f"{output}/hourly_counts", _HOUR_KEY, f"{_HOUR_SCHEMA}, n_sites bigint"
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        records_df = with_category(batch_df, taxonomy).selectExpr(
            "date(captured_at) AS event_day",
            "hour(captured_at) AS event_hour",
            "coalesce(category, 'unmapped') AS category",
            "site_id",
        )
        site_counts_df = records_df.groupBy(*_HOUR_KEY, "site_id").agg(
            *aliased_columns(n="count(*)")
        )
        by_hour = batch_log.append_and_recall(site_counts_df, batch_no).groupBy(
            *_HOUR_KEY
        )
        hourly_table.upsert(
            by_hour.agg(
                *aliased_columns(n="sum(n)", n_sites="count(DISTINCT site_id)")
            ),
            batch_no,
        )

    connections_df = read_stream(spark, tables, "connections", pace).where(
        "captured_at IS NOT NULL"
    )
    run_stream(
        connections_df.selectExpr("captured_at", "label", "site_id"),
        process_batch,
        output,
        pace,
    )
    return hourly_table.read()


def stream_confusion_counts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    pace: Pace = RATE_LIMITED_TRIGGER,
) -> DataFrame:
    """Maintain the confusion matrix and per-class accuracy for each run and round."""
    output = output or new_scratch_dir(spark, "confusion-counts")
    eval_outputs_df = filter_valid_outputs(
        read_stream(spark, tables, "eval_outputs", pace)
    )
    matrices_df = build_confusion_matrices(eval_outputs_df, ROUND_KEY)
    return explode_matrix_rows(
        _upsert_aggregates(matrices_df, ROUND_KEY, output, "round_matrices", pace)
    )


def stream_login_outcomes(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    pace: Pace = RATE_LIMITED_TRIGGER,
) -> DataFrame:
    """Maintain each user's login outcome counts and latest outcome by ``log_id``."""
    output = output or new_scratch_dir(spark, "login-outcomes")
    auth_logs_df = read_stream(spark, tables, "auth_logs", pace).where(
        "username IS NOT NULL"
    )
    agg_columns = aliased_columns(
        **OUTCOME_COUNTS,
        last_log_id="max(log_id)",
        last_outcome="max_by(outcome, log_id)",
    )
    user_outcomes_df = with_outcome(auth_logs_df).groupBy("username").agg(*agg_columns)
    return _upsert_aggregates(
        user_outcomes_df, ["username"], output, "user_outcomes", pace
    )


def _upsert_aggregates(
    aggregates_df: DataFrame, keys: Sequence[str], output: str, name: str, pace: Pace
) -> DataFrame:
    table = KeyedTable(
        aggregates_df.sparkSession, f"{output}/{name}", keys, aggregates_df.schema
    )
    run_stream(aggregates_df, table.upsert, output, pace, mode="update")
    return table.read()
