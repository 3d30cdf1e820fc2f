"""Compare the predictions of two saved runs, of any architecture, on the same uploads."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.functions.classes import softmax
from vigilmesh.operators.scoring import score
from vigilmesh.operators.vocabulary import Vocabulary
from vigilmesh.plans.scoring.jobs import publish_detector
from vigilmesh.plans.scoring.uploads import (
    load_detector,
    prediction_store,
    validate_and_split_uploads,
)
from vigilmesh.plans.training.jobs import federated_linear_training
from vigilmesh.session import checkpoint, new_scratch_dir, run_concurrently
from vigilmesh.sources.tables import read_table
from vigilmesh.sources.text_files import read_lines


def compare_models_on_uploads(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score the uploads with the linear detector and the neural network, and flag disagreements.

    The linear detector is trained first. Both models are saved as runs and reloaded for scoring.
    """
    output = output or new_scratch_dir(spark, "model-comparison")
    run_dirs = {name: f"{output}/{name}_run" for name in ("linear", "network")}
    run_concurrently(
        spark,
        lambda: federated_linear_training(spark, tables, run_dirs["linear"]),
        lambda: publish_detector(spark, tables, run_dirs["network"]),
    )
    return _compare_runs(read_table(spark, tables, "upload_lines"), run_dirs, output)


def compare_runs_on_folder(
    spark: SparkSession, first: str, second: str, uploads: str, output: str
) -> DataFrame:
    """Score a directory of uploads with two runs, using each one's last round and feature state."""
    run_dirs = {"first": first, "second": second}
    return _compare_runs(read_lines(spark, uploads, "upload_id"), run_dirs, output)


def _compare_runs(
    lines: DataFrame, run_dirs: Mapping[str, str], output: str
) -> DataFrame:
    """Score with both runs, rejecting uploads with a value missing from either vocabulary."""
    spark = lines.sparkSession
    detectors = run_concurrently(
        spark, *(partial(load_detector, spark, path) for path in run_dirs.values())
    )
    vocab_a, vocab_b = (detector.state.vocabulary for detector in detectors)
    common_df = vocab_a.to_table(spark).join(
        vocab_b.to_table(spark), ["column_name", "val"], "semi"
    )
    common_vocab = Vocabulary.from_table(checkpoint(common_df), vocab_a.columns)
    validation_df, records, invalid_lines = validate_and_split_uploads(
        lines, common_vocab
    )

    text_cols = ", ".join(vocab_a.columns)
    for name, (state, network) in zip(run_dirs, detectors):
        prepared_df = state.transform(
            records.selectExpr("*", f"struct({text_cols}) AS texts")
        )
        records = score(prepared_df, network, state.classes).selectExpr(
            *(
                f"texts.{column}" if column in vocab_a.columns else column
                for column in records.columns
            ),
            f"predicted_label AS {name}_label",
            f"array_max({softmax('logits')}) AS {name}_probability",
        )
    comparison_df = records.selectExpr(
        "upload_id",
        "line_no",
        *(
            f"{name}_{suffix}"
            for name in run_dirs
            for suffix in ("label", "probability")
        ),
        " = ".join(f"{name}_label" for name in run_dirs) + " AS agree",
    )
    store = prediction_store(spark, f"{output}/comparison")
    store.save(validation_df, comparison_df, invalid_lines)
    return store.accepted()
