"""End-to-end pipeline: ingest raw files, prepare features, train, and score the uploads.

Each stage persists its result in the output directory, so a restart skips completed stages and
rounds. Only new or changed uploads are scored.
"""

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.functions.classes import class_code
from vigilmesh.operators.features import FeatureState
from vigilmesh.operators.lookups import Lookup
from vigilmesh.operators.scoring import score
from vigilmesh.operators.splits import partition_by_class
from vigilmesh.operators.taxonomy import STANDARD_TAXONOMY
from vigilmesh.plans.ingest.jobs import load_lines, record_store, read_stored_records
from vigilmesh.plans.inputs import read_taxonomy
from vigilmesh.plans.preparation.jobs import write_prepared_datasets
from vigilmesh.plans.scoring.uploads import load_detector, score_new_uploads
from vigilmesh.plans.training.jobs import DEFAULT_TRAINING_SETTINGS
from vigilmesh.plans.training.run import TrainingRun, TrainingSettings
from vigilmesh.session import new_scratch_dir
from vigilmesh.sources.tables import read_table
from vigilmesh.sources.text_files import read_connection_files, read_lines

_LINE_ID = ("file_id", "line_no")


def train_and_score_from_files(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Train on ``connection_lines``, then score its test split and ``upload_lines``."""
    output = output or new_scratch_dir(spark, "training")
    return _train_and_score(
        read_table(spark, tables, "connection_lines"),
        read_table(spark, tables, "upload_lines"),
        read_taxonomy(spark, tables),
        TrainingRun(spark, output, settings, "label_skew", [tables]),
    )


def train_and_score_folders(
    spark: SparkSession,
    train: str,
    test: str,
    uploads: str,
    output: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Train on a directory of raw files, then score the test files and a directory of uploads."""
    return _train_and_score(
        read_connection_files(spark, train, test),
        read_lines(spark, uploads, "upload_id"),
        STANDARD_TAXONOMY,
        TrainingRun(spark, output, settings, "label_skew", [train, test]),
    )


def _train_and_score(
    lines: DataFrame, uploads: DataFrame, taxonomy: Lookup, run: TrainingRun
) -> DataFrame:
    spark, last_round = run.spark, run.settings.rounds

    def load_and_prepare(folder: str) -> DataFrame:
        store = record_store(spark, f"{folder}/records")
        if store.is_empty():
            load_lines(lines, taxonomy, store)
        records = read_stored_records(store).selectExpr(
            "*", f"{class_code('category')} AS class_code"
        )
        return write_prepared_datasets(
            records, FeatureState.fit(records), _LINE_ID, folder
        )

    prepared_df = run.prepared(load_and_prepare)
    test_df = prepared_df.where("is_test")
    run.train(partition_by_class(prepared_df.where("NOT is_test")), test_df, _LINE_ID)

    detector = load_detector(spark, run.folder, last_round)
    predictions = score_new_uploads(
        uploads, detector, f"{run.folder}/uploads/round_{last_round}"
    )

    test_predictions = score(test_df, detector.network).selectExpr(
        "'test' AS origin", *_LINE_ID, "category AS actual_label", "predicted_label"
    )
    upload_predictions = predictions.selectExpr(
        "'upload' AS origin", "upload_id AS file_id", "line_no", "predicted_label"
    )
    return test_predictions.unionByName(upload_predictions, allowMissingColumns=True)
