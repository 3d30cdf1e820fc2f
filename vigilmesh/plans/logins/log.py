"""CSV ingestion and export, profiling, and train/test splits for the login log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vigilmesh.domain import DEFAULT_SEED
from vigilmesh.functions.numbers import parse_long
from vigilmesh.functions.sql import aliased_columns
from vigilmesh.functions.text import normalize_text, parse_yes_no
from vigilmesh.operators.csv_lines import merge_multiline_records, select_fields
from vigilmesh.operators.profiling import (
    distinct_values_by_first_seen,
    preview,
    ranked_value_counts,
)
from vigilmesh.operators.sketches import approx_frequent_values
from vigilmesh.operators.splits import exact_holdout, stable_holdout
from vigilmesh.session import checkpoint, new_scratch_dir
from vigilmesh.sources.csv_files import read_csv, write_csv, write_from_csv_lines
from vigilmesh.sources.tables import read_table, write_table
from vigilmesh.sources.text_files import read_lines

# Aggregate expressions over an ``outcome`` column of 1, 0 or null.
OUTCOME_COUNTS = {
    "n_success": "count_if(outcome = 1)",
    "n_failure": "count_if(outcome = 0)",
    "n_unknown": "count_if(outcome IS NULL)",
}

# Maps each login table column to its header in the CSV exports.
_CSV_HEADERS = {
    "logged_at": "timestamp",
    "username": "username",
    "ip_address": "ip_address",
    "login_attempts": "login_attempts",
    "failed_attempts": "failed_attempts",
    "success": "success",
}
_COUNTER_COLUMNS = ("login_attempts", "failed_attempts")
_PROFILED_COLUMNS = ("success", "username", "ip_address")


def load_login_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the login exports in ``csv_lines`` into one typed table; quarantine malformed lines.

    Columns are resolved by name from each file's header. Missing-value markers, absent columns and
    non-integer counters become null.
    """
    output = output or new_scratch_dir(spark, "logins")
    lines = (
        read_table(spark, tables, "csv_lines")
        .where("dataset = 'logins'")
        .drop("dataset")
    )
    return write_from_csv_lines(lines, _select_typed_logins, output, "logins")


def load_login_folder(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Load a folder of login exports using each file's own header, like ``load_login_csv``.

    Also accepts the output of ``export_login_csv``: values may span multiple lines, and the
    timestamp header may be ``logged_at``. Lines must end in a line feed.
    """
    lines = checkpoint(
        merge_multiline_records(read_lines(spark, exports, line_end="\n"))
    )
    normalized_header = expr(
        "transform(header, name -> IF(name = 'logged_at', 'timestamp', name))"
    )
    return write_from_csv_lines(
        lines,
        lambda df: _select_typed_logins(df.withColumn("header", normalized_header)),
        output,
        "logins",
    )


def export_login_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the login log as CSV files with headers, and return the rows read back from them.

    Compare the result with the log to verify the round trip, which is lossless except that empty
    strings are read back as null. Rerunning the export overwrites the files.
    """
    export_dir = f"{output or new_scratch_dir(spark, 'login-export')}/login_csv"
    logins = read_table(spark, tables, "auth_logs")
    write_csv(logins, export_dir)
    return read_csv(spark, export_dir, logins.schema)


def login_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five rows of the login log, unchanged."""
    return preview(read_table(spark, tables, "auth_logs"), "log_id")


def first_seen_values(spark: SparkSession, tables: str) -> DataFrame:
    """List the distinct raw outcomes, usernames and IP addresses in order of first appearance.

    Values are not normalised and nulls are included, so the result shows every variant that
    cleaning must handle.
    """
    first_seen = distinct_values_by_first_seen(
        read_table(spark, tables, "auth_logs"), _PROFILED_COLUMNS, "log_id"
    )
    return first_seen.withColumnRenamed("first_row", "first_log_id")


def login_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count and rank the normalised outcomes, the usernames and the IP addresses.

    Shows the class balance and the most active users and addresses. Nulls are excluded, and ties
    are broken by value.
    """
    logins = read_table(spark, tables, "auth_logs")
    normalized = logins.selectExpr(
        "* EXCEPT (success)", f"{normalize_text('success')} AS success"
    )
    return ranked_value_counts(normalized, _PROFILED_COLUMNS)


def approx_frequent_logins(spark: SparkSession, tables: str) -> DataFrame:
    """Find usernames and IP addresses in at least 1% of the log, without counting the long tail.

    There are no false negatives, and counts are underestimated by at most 0.1% of the column's
    values.
    """
    logins = read_table(spark, tables, "auth_logs")
    return approx_frequent_values(logins, ["username", "ip_address"])


def login_outcomes_by_address(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate login counts, distinct users and the failure rate per source IP address.

    Many users combined with a high failure rate suggest password spraying. Unknown outcomes are
    excluded from the rate.
    """
    per_user = (
        with_outcome(
            read_table(spark, tables, "auth_logs").where("ip_address IS NOT NULL")
        )
        .groupBy("ip_address", "username")
        .agg(*aliased_columns(n="count(*)", **OUTCOME_COUNTS))
    )
    return per_user.groupBy("ip_address").agg(
        *aliased_columns(
            n="sum(n)",
            n_users="count(username)",
            **{name: f"sum({name})" for name in OUTCOME_COUNTS},
            failure_share="try_divide(sum(n_failure), sum(n_success + n_failure))",
        )
    )


def holdout_split(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    share: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly hold out exactly ``share`` of the login log, and write both splits.

    The holdout size is rounded up. The split is deterministic, but adding rows can move a few
    existing rows between train and test; ``stable_holdout_split`` avoids that.
    """
    output = output or new_scratch_dir(spark, "login-split")
    split = exact_holdout(
        read_table(spark, tables, "auth_logs"), ["log_id"], share, seed
    )
    written = write_table(split, f"{output}/login_split", partition_by=["is_test"])
    return written.selectExpr("log_id", "is_test")


def stable_holdout_split(
    spark: SparkSession, tables: str, share: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out about ``share`` of the login log, keeping assignments stable as the log grows."""
    log_ids = read_table(spark, tables, "auth_logs").selectExpr("log_id")
    return stable_holdout(log_ids, ["log_id"], share, seed)


def with_outcome(logins: DataFrame) -> DataFrame:
    """Add ``outcome``: 1 for a successful login, 0 for a failed one, null if unknown."""
    return logins.selectExpr("*", f"{parse_yes_no('success')} AS outcome")


def _select_typed_logins(records: DataFrame) -> DataFrame:
    typed_exprs = [
        f"{parse_long(c)} AS {c}" if c in _COUNTER_COLUMNS else c for c in _CSV_HEADERS
    ]
    key_columns = ["file_id", "line_no"]
    return select_fields(records, key_columns, _CSV_HEADERS).selectExpr(
        *key_columns, *typed_exprs
    )
