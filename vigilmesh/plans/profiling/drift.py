"""Week-over-week drift monitoring for a table."""

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.functions.sql import quoted
from vigilmesh.operators.columns import numeric_columns
from vigilmesh.operators.drift import distribution_drift
from vigilmesh.session import new_scratch_dir
from vigilmesh.sources.tables import read_as_stored, write_table

WEEK_SECONDS = 7 * 24 * 3600
MONITORED_SESSION_COLUMNS = (
    "transport",
    "cipher",
    "agent",
    "packet_bytes",
    "login_tries",
    "failed_tries",
    "duration_s",
    "reputation",
    "sensor_build",
    "flagged",
)


def session_drift_report(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    table: str = "net_sessions",
    time: str = "opened_epoch",
    columns: tuple[str, ...] = MONITORED_SESSION_COLUMNS,
) -> DataFrame:
    """Score each column's week-over-week distribution drift from 0 to 1.

    ``time`` names a column of timestamps or epoch seconds; rows where it is null are ignored. Weeks
    are counted from the Unix epoch. Null, NaN and infinite values are counted separately and do not
    affect the distributions.
    """
    output = output or new_scratch_dir(spark, "drift")
    df = read_as_stored(spark, tables, table)
    epoch_seconds = quoted(time)
    if dict(df.dtypes).get(time) == "timestamp":
        epoch_seconds = f"unix_seconds({epoch_seconds})"
    elif time not in numeric_columns(df):
        epoch_seconds = f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {epoch_seconds}::TIMESTAMP_NTZ)"
    drift = distribution_drift(
        df, f"bigint(floor({epoch_seconds} / {WEEK_SECONDS}))", columns
    )
    weekly_drift = drift.withColumnsRenamed(
        {"period": "week_no", "previous_period": "previous_week_no"}
    )
    return write_table(weekly_drift, f"{output}/drift")
