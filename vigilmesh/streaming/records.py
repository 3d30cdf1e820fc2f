"""Streaming jobs that ingest raw connection lines and score typed connection records."""

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.domain import FEATURES
from vigilmesh.functions.sql import case_when
from vigilmesh.operators.columns import is_complete
from vigilmesh.operators.lookups import Lookup
from vigilmesh.operators.record_lines import (
    IS_NON_EMPTY_LINE,
    validate_delivery_lines,
    select_typed_records,
)
from vigilmesh.operators.scoring import score
from vigilmesh.plans.inputs import read_taxonomy
from vigilmesh.plans.scoring.jobs import publish_detector
from vigilmesh.plans.scoring.uploads import Detector, load_detector
from vigilmesh.session import new_scratch_dir
from vigilmesh.sources.files import exists
from vigilmesh.sources.versioned import VersionedTable
from vigilmesh.streaming.batch_log import BatchLog
from vigilmesh.streaming.runner import (
    RATE_LIMITED_TRIGGER,
    Pace,
    read_stream,
    run_stream,
)

_LINE_COLUMNS = ("file_id", "line_no", "is_test", "status", "category")
_LINES_PER_PAGE = 256
_PREDICTION_SCHEMA = (
    "record_id bigint, site_id bigint, status string, predicted_label string"
)


def stream_ingest_connection_lines(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    pace: Pace = RATE_LIMITED_TRIGGER,
) -> DataFrame:
    """Ingest and deduplicate connection lines, and return the status of each line.

    In ``lines``, the ``status=loaded`` partition holds the typed records. The other partitions
    hold quarantined rows, which keep the raw line instead of the parsed values. Batches are
    deduplicated against this table, so duplicates can arrive arbitrarily late without requiring
    per-line streaming state. Each batch only looks up previously ingested lines with nearby line
    numbers, regardless of file size.
    """
    output = output or new_scratch_dir(spark, "line-stream")
    taxonomy = read_taxonomy(spark, tables)
    line_stream = read_stream(spark, tables, "connection_lines", pace).where(
        IS_NON_EMPTY_LINE
    )
    line_stream = line_stream.selectExpr("*", f"line_no DIV {_LINES_PER_PAGE} AS page")
    schema = _load_or_quarantine(line_stream, taxonomy).schema
    batch_log = BatchLog(
        spark, f"{output}/lines", ["file_id", "page"], schema, partition_by=["status"]
    )

    def append_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        existing_df = batch_log.earlier_rows(batch_df, batch_id)
        if existing_df is not None:
            new_df = new_df.join(
                existing_df.hint("merge"), ["file_id", "line_no"], "anti"
            )
        batch_log.rows.write(_load_or_quarantine(new_df, taxonomy), batch_id)

    run_stream(line_stream, append_new_lines, output, pace)
    return batch_log.rows.read().selectExpr(*_LINE_COLUMNS)


def stream_score_connections(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str | None = None,
    pace: Pace = RATE_LIMITED_TRIGGER,
) -> DataFrame:
    """Predict the category of each incoming record and quarantine those that cannot be scored.

    ``model`` is the directory of a training run. If omitted, the detector from the input tables
    is saved before the first batch and reused across restarts.
    """
    output = output or new_scratch_dir(spark, "prediction-stream")
    if model is None:
        model = f"{output}/detector"
        if not exists(spark, f"{output}/predictions"):
            publish_detector(spark, tables, model)
    detector = load_detector(spark, model)
    predictions_table = VersionedTable(
        spark, f"{output}/predictions", _PREDICTION_SCHEMA, partition_by=["status"]
    )

    def write_predictions(batch_df: DataFrame, batch_id: int) -> None:
        predictions_table.write(score_or_quarantine(batch_df, detector), batch_id)

    run_stream(
        read_stream(spark, tables, "connections", pace), write_predictions, output, pace
    )
    return predictions_table.read().selectExpr(
        "record_id", "site_id", "status", "predicted_label"
    )


def score_or_quarantine(records_df: DataFrame, detector: Detector) -> DataFrame:
    """Return each record's ``status`` and ``predicted_label`` (null unless status is 'scored')."""
    preprocessor, network = detector
    status_expr = case_when(
        {
            "incomplete": "NOT complete",
            "unseen": " OR ".join(
                f"{column} IS NULL" for column in preprocessor.vocabulary.columns
            ),
        },
        otherwise="scored",
    )
    flagged_df = records_df.selectExpr(
        "*", f"{is_complete(records_df, FEATURES)} AS complete"
    )
    encoded_df = preprocessor.standardize(
        preprocessor.vocabulary.encode(flagged_df, strict=False)
    )
    validated_df = encoded_df.selectExpr(
        "record_id", "site_id", f"{status_expr} AS status", "features"
    )
    # Run quarantined records through the network as zero vectors to avoid scanning the batch twice.
    zero_vector_expr = f"array_repeat(float(0), {len(FEATURES)})"
    model_input_df = validated_df.selectExpr(
        "* EXCEPT (features)",
        f"IF(status = 'scored', features, {zero_vector_expr}) AS features",
    )
    return score(model_input_df, network, preprocessor.classes).selectExpr(
        "record_id",
        "site_id",
        "status",
        "IF(status = 'scored', predicted_label, NULL) AS predicted_label",
    )


def _load_or_quarantine(lines_df: DataFrame, taxonomy: Lookup) -> DataFrame:
    validated_df = validate_delivery_lines(lines_df, taxonomy).selectExpr(
        "* EXCEPT (head, category, line)",
        "coalesce(fault, 'loaded') AS status",
        "IF(fault IS NULL, head, NULL) AS head",
        "IF(fault IS NULL, category, NULL) AS category",
        "IF(fault IS NULL, NULL, line) AS line",
    )
    return select_typed_records(
        validated_df, before=_LINE_COLUMNS, after=["label", "line", "page"]
    )
