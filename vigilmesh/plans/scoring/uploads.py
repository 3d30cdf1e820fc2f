"""Score uploaded files with a saved detector. An upload with any invalid line is rejected."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.domain import FEATURES, RECORD_WIDTH
from vigilmesh.functions.sql import literal, aliased_columns
from vigilmesh.operators.columns import to_double_array
from vigilmesh.operators.features import FeatureState
from vigilmesh.operators.lookups import make_deduplicator, lookup_join
from vigilmesh.operators.network import Network
from vigilmesh.operators.record_lines import (
    FEATURE_HEADER,
    validate_upload_lines,
    split_lines_by_acceptance,
    split_lines,
    select_typed_records,
    summarize_upload_validation,
)
from vigilmesh.operators.scoring import score
from vigilmesh.operators.vocabulary import Vocabulary
from vigilmesh.session import checkpoint, run_concurrently
from vigilmesh.sources.deliveries import DeliveryStore
from vigilmesh.sources.models import load_run
from vigilmesh.sources.versioned import KeyedTable


class Detector(NamedTuple):
    """A network and the fitted feature state used to preprocess its input."""

    state: FeatureState
    network: Network


class ScoredUploads(NamedTuple):
    verdicts: DataFrame
    predictions: DataFrame
    faulty_lines: DataFrame


def load_detector(
    spark: SparkSession, folder: str, round_no: int | None = None
) -> Detector:
    """Load one round of a run (the last by default). Raise ``ModelError`` if any part is absent."""
    state, networks = load_run(spark, folder, None if round_no is None else [round_no])
    return Detector(state, networks[max(networks)])


def prediction_store(spark: SparkSession, folder: str) -> DeliveryStore:
    return DeliveryStore(spark, folder, "upload_id")


def select_uploads_with_header(lines: DataFrame) -> DataFrame:
    """Return the uploads that start with the feature header, with the header line set to null."""
    is_header = f"line_no = 1 AND line = {literal(FEATURE_HEADER)}"
    ids_with_header = checkpoint(
        lines.where(is_header).selectExpr("upload_id").distinct()
    )
    return lookup_join(lines, ids_with_header, ["upload_id"], "semi").selectExpr(
        "upload_id", "line_no", "IF(line_no = 1, NULL, line) AS line"
    )


def score_upload_lines(
    lines: DataFrame, detector: Detector, n_fields: int = RECORD_WIDTH
) -> ScoredUploads:
    """Validate every upload and score each line of the accepted ones."""
    state, network = detector
    validation_df, records, invalid_lines = validate_and_split_uploads(
        lines, state.vocabulary, n_fields
    )
    predictions = score(state.transform(records), network, state.classes).selectExpr(
        "upload_id",
        "line_no",
        f"{to_double_array(FEATURES)} AS encoded",
        "predicted_label",
    )
    return ScoredUploads(validation_df, predictions, invalid_lines)


def score_new_uploads(lines: DataFrame, detector: Detector, folder: str) -> DataFrame:
    """Return predictions for the uploads, scoring only those not already stored in ``folder``.

    Uploads are matched on ID and a checksum of their lines, so an ID reused with different content
    is rescored.
    """
    checksum = aliased_columns(
        checksum="sum(CAST(xxhash64(line_no, line) AS DECIMAL(38)))"
    )
    current_df = checkpoint(lines.groupBy("upload_id").agg(*checksum))
    store = prediction_store(lines.sparkSession, folder)
    checksum_table = KeyedTable(
        lines.sparkSession, f"{folder}/checksums", ["upload_id"], current_df.schema
    )
    new_df = checkpoint(
        current_df.join(checksum_table.read().hint("merge"), current_df.columns, "anti")
    )
    if store.is_empty() or not new_df.isEmpty():
        store.save(
            *score_upload_lines(
                lookup_join(lines, new_df, ["upload_id"], "semi"), detector
            )
        )
        checksum_table.upsert(new_df)
    return lookup_join(store.accepted(), current_df, ["upload_id"], "semi")


def validate_and_split_uploads(
    lines: DataFrame, vocabulary: Vocabulary, n_fields: int = RECORD_WIDTH
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-upload validation results, typed records of accepted uploads and invalid lines."""
    validation_df, deduplicate = run_concurrently(
        lines.sparkSession,
        lambda: checkpoint(
            summarize_upload_validation(
                validate_upload_lines(lines, vocabulary, n_fields)
            )
        ),
        lambda: make_deduplicator(lines, ["upload_id", "line_no"]),
    )
    accepted_df, rejected_df = split_lines_by_acceptance(
        lines, validation_df, "upload_id"
    )
    records = select_typed_records(
        split_lines(deduplicate(accepted_df)), before=["upload_id", "line_no"]
    )
    invalid_df = validate_upload_lines(rejected_df, vocabulary, n_fields).where(
        "fault IS NOT NULL"
    )
    return (
        validation_df,
        records,
        invalid_df.selectExpr("upload_id", "line_no", "line", "fault").distinct(),
    )
