"""Individual profiling jobs for the connection records, the login log and the session export."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.domain import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from vigilmesh.functions.sql import literal
from vigilmesh.operators.associations import (
    pearson_correlations,
    uncertainties,
    variance_ratios,
)
from vigilmesh.operators.columns import numeric_columns, text_columns
from vigilmesh.operators.csv_lines import (
    profile_fields,
    select_typed_fields,
    unpivot_fields,
)
from vigilmesh.operators.profiling import (
    column_info,
    duplicate_counts,
    extreme_values,
    histograms,
    numeric_value_counts,
    summarize_numeric_columns,
    text_value_counts,
)
from vigilmesh.operators.sketches import distinct_estimates, approx_quantiles
from vigilmesh.plans.inputs import read_training_connections
from vigilmesh.session import new_scratch_dir, run_concurrently
from vigilmesh.sources.csv_files import write_from_csv_lines
from vigilmesh.sources.tables import read_as_stored, read_table
from vigilmesh.sources.text_files import read_lines

_SESSION_CATEGORIES = ("transport", "cipher", "agent")


def table_info(spark: SparkSession, tables: str) -> DataFrame:
    """Return the shape of the three raw tables, with each column's type and missing-value count.

    Only null and NaN count as missing; empty strings and infinity do not.
    """
    table_names = ("connections", "auth_logs", "net_sessions")
    raw_dfs = run_concurrently(
        spark, *(partial(read_as_stored, spark, tables, name) for name in table_names)
    )
    return _profile_each_table(dict(zip(table_names, raw_dfs)), column_info)


def duplicate_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the duplicate rows in the three raw tables, ignoring ID columns.

    Duplicates get extra weight in training and can leak across a train/test split. They are only
    counted, not removed.
    """
    dfs_by_table = {
        "connections": read_table(spark, tables, "connections").selectExpr(
            *FEATURES, "label"
        ),
        "auth_logs": read_table(spark, tables, "auth_logs").drop("log_id"),
        "net_sessions": read_table(spark, tables, "net_sessions"),
    }
    return _profile_each_table(dfs_by_table, duplicate_counts)


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the cardinality of every login and session column, to size vocabularies.

    Uses a single scan and shuffles no raw values. Estimates are typically within 1%.
    """
    dfs_by_table = {
        name: read_table(spark, tables, name) for name in ("auth_logs", "net_sessions")
    }
    return _profile_each_table(dfs_by_table, distinct_estimates)


def numeric_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute counts, range, exact quantiles and moments for each numeric session column.

    Non-finite values count as missing. Quantiles are interpolated; variance, skewness and excess
    kurtosis are sample statistics.
    """
    sessions = read_table(spark, tables, "net_sessions")
    return summarize_numeric_columns(
        numeric_value_counts(sessions, numeric_columns(sessions))
    )


def top_values(spark: SparkSession, tables: str) -> DataFrame:
    """List each session column's ten most frequent values, and the extremes of numeric columns.

    Useful for spotting sentinel values such as -1 or the string "None".
    """
    sessions = read_table(spark, tables, "net_sessions")
    text_counts = text_value_counts(sessions, text_columns(sessions))
    return extreme_values(
        text_counts, numeric_value_counts(sessions, numeric_columns(sessions))
    )


def uncertainty_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the uncertainty coefficient (Theil's U) between categorical session columns.

    0 means that ``column_y`` carries no information about ``column_x``, and 1 that it fully
    determines it. The measure is asymmetric, so both directions are reported.
    """
    pairs = list(permutations([*_SESSION_CATEGORIES, "flagged"], 2))
    return uncertainties(read_table(spark, tables, "net_sessions"), pairs)


def correlation_ratios(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation ratio of each numeric session column with each categorical one.

    0 means that all categories have the same mean, and 1 that the category determines the value.
    """
    sessions = read_table(spark, tables, "net_sessions")
    return variance_ratios(sessions, _SESSION_CATEGORIES, numeric_columns(sessions))


def feature_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a ten-bin histogram of every numeric connection feature.

    All finite values are counted, even in otherwise invalid records. Empty bins are kept so that
    heavy tails are visible.
    """
    bin_counts = histograms(read_table(spark, tables, "connections"), NUMERIC_FEATURES)
    return bin_counts.withColumnRenamed("column_name", "feature")


def approx_feature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate five quantiles of every numeric connection feature, for the train and test sets.

    Each estimate is an observed value with a rank error of at most 0.1%. Unlike exact quantiles,
    this requires no sort.
    """
    connections = read_table(spark, tables, "connections")
    estimates = approx_quantiles(connections, NUMERIC_FEATURES, by=["is_test"])
    return estimates.withColumnRenamed("column_name", "feature")


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric connection features.

    Useful for finding redundant features. The correlation is undefined if either is constant.
    """
    correlations = pearson_correlations(
        read_table(spark, tables, "connections"), NUMERIC_FEATURES
    )
    return correlations.toDF("feature_a", "feature_b", "n", "r")


def feature_class_relevance(spark: SparkSession, tables: str) -> DataFrame:
    """Score each feature's association with the class of the training records, from 0 to 1.

    Text features use the uncertainty coefficient and numeric features the correlation ratio, so
    scores are only comparable within the same measure.
    """
    train = read_training_connections(spark, tables)
    text_scores, numeric_scores = run_concurrently(
        spark,
        lambda: uncertainties(
            train, [("category", feature) for feature in TEXT_FEATURES]
        ),
        lambda: variance_ratios(train, ["category"], NUMERIC_FEATURES),
    )
    scores = text_scores.selectExpr(
        "column_y", "'uncertainty'", "coefficient", "n"
    ).union(
        numeric_scores.selectExpr("number_column", "'correlation_ratio'", "eta", "n")
    )
    return scores.where("n > 0").drop("n").toDF("feature", "measure", "score")


def profile_csv_exports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Infer the type of every column of each dataset in ``csv_lines``, and profile its values.

    Types are inferred from all lines of all files, so that an unexpected value late in the data
    cannot break a load. Malformed lines are quarantined.
    """
    output = output or new_scratch_dir(spark, "csv-profile")
    return _profile_lines(read_table(spark, tables, "csv_lines"), output)


def profile_csv_folder(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Profile any folder of CSV files with headers as one dataset, named after the folder."""
    dataset = literal(exports.rstrip("/").rpartition("/")[2])
    lines = read_lines(spark, exports).selectExpr("*", f"{dataset} AS dataset")
    return _profile_lines(lines, output)


def load_session_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the session exports in ``csv_lines`` into one table, inferring its schema."""
    output = output or new_scratch_dir(spark, "sessions")
    lines = (
        read_table(spark, tables, "csv_lines")
        .where("dataset = 'sessions'")
        .drop("dataset")
    )
    parse_fields = partial(select_typed_fields, keep=["file_id", "line_no"])
    return write_from_csv_lines(lines, parse_fields, output, "sessions")


def _profile_lines(lines: DataFrame, output: str) -> DataFrame:
    def profile_records(records: DataFrame) -> DataFrame:
        return profile_fields(unpivot_fields(records, ["dataset"]), by=["dataset"])

    return write_from_csv_lines(lines, profile_records, output, "column_profile")


def _profile_each_table(
    dfs_by_table: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    profiles = (
        profile_fn(df).selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in dfs_by_table.items()
    )
    return reduce(DataFrame.unionByName, profiles)
