"""Jobs that score uploads and connection records with the final saved model."""

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.domain import FEATURES, FINAL_ROUND, NORMAL_CLASS
from vigilmesh.functions.classes import (
    N_CLASSES,
    class_code,
    class_counts,
    class_name,
    predicted_class,
)
from vigilmesh.functions.sql import array_of, aliased_columns
from vigilmesh.operators.features import text_features
from vigilmesh.operators.record_lines import (
    validate_upload_lines,
    summarize_upload_validation,
)
from vigilmesh.operators.scoring import score
from vigilmesh.operators.vocabulary import Vocabulary
from vigilmesh.plans.inputs import load_final_scoring_inputs, read_valid_connections
from vigilmesh.plans.scoring.uploads import (
    Detector,
    select_uploads_with_header,
    load_detector,
    prediction_store,
    score_upload_lines,
)
from vigilmesh.session import new_scratch_dir
from vigilmesh.sources.models import save_run
from vigilmesh.sources.tables import read_table
from vigilmesh.sources.text_files import read_lines


def score_uploads(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict the category of every line in the valid, headerless 43-field uploads.

    ``model`` is a training run directory and defaults to the detector in the input tables. Each
    upload gets a validation result with a reason. Rescoring an upload replaces its predictions.
    """
    output = output or new_scratch_dir(spark, "upload-predictions")
    detector = load_detector(
        spark, model or publish_detector(spark, tables, f"{output}/detector")
    )
    return _score_and_store(read_table(spark, tables, "upload_lines"), detector, output)


def score_headed_uploads(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict the category of every line in the valid uploads that have a header row.

    These uploads contain only the 41 features. Otherwise this behaves like ``score_uploads``.
    """
    output = output or new_scratch_dir(spark, "upload-predictions")
    detector = load_final_detector(spark, tables, model)
    lines = read_table(spark, tables, "upload_lines")
    return _score_and_store(lines, detector, output, headed=True).drop("encoded")


def score_upload_folder(
    spark: SparkSession,
    uploads: str,
    model: str,
    output: str,
    round_no: int | None = None,
    headed: bool = False,
) -> DataFrame:
    """Score a directory of uploads with one round of the ``model`` run (the last by default)."""
    detector = load_detector(spark, model, round_no)
    return _score_and_store(
        read_lines(spark, uploads, "upload_id"), detector, output, headed
    )


def validate_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each upload can be scored and, if not, where and why it first fails.

    Checks apply in order: field count (``width``), unknown protocol, service or flag (``unseen``),
    then malformed numbers (``number``). Empty lines are skipped, and a header row is invalid.
    """
    records = read_valid_connections(spark, tables)
    vocabulary = Vocabulary.fit(records, text_features(records))
    lines = read_table(spark, tables, "upload_lines")
    return summarize_upload_validation(validate_upload_lines(lines, vocabulary))


def upload_threat_summary(
    spark: SparkSession, tables: str, model: str | None = None
) -> DataFrame:
    """Summarize each scored upload with its class counts, attack share and most frequent threat.

    Helps analysts prioritize uploads and find the first attack line in each. Rejected and empty
    uploads are excluded.
    """
    lines = read_table(spark, tables, "upload_lines")
    predictions = score_upload_lines(
        lines, load_final_detector(spark, tables, model)
    ).predictions
    threat_counts = array_of(
        "0" if c == NORMAL_CLASS else f"class_counts[{c}]" for c in range(N_CLASSES)
    )
    top_threat = class_name(predicted_class(threat_counts))
    return (
        predictions.selectExpr("*", f"{class_code('predicted_label')} AS predicted")
        .groupBy("upload_id")
        .agg(
            *aliased_columns(
                n="count(*)",
                class_counts=class_counts("predicted"),
                attack_share=f"count_if(predicted != {NORMAL_CLASS}) / count(*)",
                first_attack_line=f"min(IF(predicted != {NORMAL_CLASS}, line_no, NULL))",
            )
        )
        .selectExpr(
            "* EXCEPT (first_attack_line)",
            f"IF(attack_share > 0, {top_threat}, NULL) AS top_threat",
            "first_attack_line",
        )
    )


def network_logits(
    spark: SparkSession, tables: str, model: str | None = None
) -> DataFrame:
    """Return the final model's logits and predicted class for every valid record.

    Logits are ordered by class code. Softmax is not applied, so callers can set their own
    thresholds.
    """
    records, state, network = load_final_scoring_inputs(spark, tables, model)
    scored_df = score(state.transform(records), network)
    return scored_df.selectExpr("record_id", "logits", "predicted", "predicted_label")


def load_final_detector(
    spark: SparkSession, tables: str, model: str | None = None
) -> Detector:
    """Load the last round and its feature state from the ``model`` run, or ``model_params``."""
    if model:
        return load_detector(spark, model)
    return Detector(*load_final_scoring_inputs(spark, tables)[1:])


def publish_detector(spark: SparkSession, tables: str, run_dir: str) -> str:
    """Save the detector from the input tables to a run directory, so predictions are traceable."""
    state, network = load_final_detector(spark, tables)
    save_run(spark, run_dir, state, {FINAL_ROUND: network})
    return run_dir


def _score_and_store(
    lines: DataFrame, detector: Detector, output: str, headed: bool = False
) -> DataFrame:
    if headed:
        scored = score_upload_lines(
            select_uploads_with_header(lines), detector, len(FEATURES)
        )
    else:
        scored = score_upload_lines(lines, detector)
    store = prediction_store(lines.sparkSession, output)
    store.save(*scored)
    return store.accepted()
