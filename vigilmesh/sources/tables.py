"""Input table schemas and readers, and writers for result tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from vigilmesh.domain import FEATURES, TEXT_FEATURES
from vigilmesh.functions.sql import quoted
from vigilmesh.sources.files import count_glob_matches

SUCCESS_MARKER = "_SUCCESS"
_SPARK_OUTPUT_GLOB = "{_SUCCESS,_temporary,part-*,*=*}"

_RATE_FEATURES = FEATURES[24:31] + FEATURES[33:]
_FEATURE_TYPES = (
    dict.fromkeys(FEATURES, "bigint")
    | dict.fromkeys(TEXT_FEATURES, "string")
    | dict.fromkeys(_RATE_FEATURES, "double")
)

SCHEMAS = {
    "connections": (
        "record_id bigint, site_id bigint, is_test boolean, captured_at timestamp_ntz, "
        + "".join(f"{name} {data_type}, " for name, data_type in _FEATURE_TYPES.items())
        + "label string, difficulty bigint"
    ),
    "connection_lines": "file_id bigint, line_no bigint, is_test boolean, line string",
    "upload_lines": "upload_id bigint, line_no bigint, line string",
    "attack_taxonomy": "attack string, category string",
    "model_params": "round_no int, layer int, kind string, out_idx int, in_idx int, param float",
    "client_updates": (
        "update_id bigint, run_id bigint, round_no int, client_id bigint, arch string, "
        "n_examples bigint, tensors array<array<float>>, sent_at timestamp_ntz"
    ),
    "client_evaluations": (
        "report_id bigint, run_id bigint, round_no int, client_id bigint, loss double, "
        "n_examples bigint, accuracy double, sent_at timestamp_ntz"
    ),
    "eval_outputs": (
        "output_id bigint, run_id bigint, round_no int, client_id bigint, label bigint, "
        "logits array<float>"
    ),
    "result_files": (
        "version_id bigint, run_id bigint, file_name string, written_at timestamp_ntz, body string"
    ),
    "auth_logs": (
        "log_id bigint, logged_at string, username string, ip_address string, "
        "login_attempts bigint, failed_attempts bigint, success string"
    ),
    "net_sessions": (
        "session_key string, transport string, cipher string, agent string, packet_bytes bigint, "
        "login_tries bigint, failed_tries bigint, duration_s double, reputation double, "
        "opened_epoch bigint, sensor_build bigint, flagged bigint, remark string"
    ),
    "csv_lines": "file_id bigint, line_no bigint, dataset string, line string",
}


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the file or directory ``<tables>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables}/{name}.parquet")


def read_as_stored(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read ``<tables>/<name>.parquet``, inferring the schema from the files."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and read it back."""
    table_writer(df, path).partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return (
        written_df.selectExpr(*map(quoted, df.columns)) if partition_by else written_df
    )


def table_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the table at ``path``; raise if it holds non-Spark files."""
    spark = df.sparkSession
    n_entries = count_glob_matches(spark, f"{path}/*")
    if n_entries and n_entries > count_glob_matches(
        spark, f"{path}/{_SPARK_OUTPUT_GLOB}"
    ):
        raise FileExistsError(
            f"{path} holds files that are not part of a table written by Spark"
        )
    writer = df.write.mode("overwrite" if n_entries else "append")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
