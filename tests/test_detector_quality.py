"""Held-out accuracy tests for each training configuration on the full sample tables."""

from functools import partial

import numpy as np
import pytest

from tests.compare import EXPECTED_SQL, run_sql
from vigilmesh.plans.training import jobs
from vigilmesh.plans.training.from_files import train_and_score_from_files
from vigilmesh.session import run_concurrently

TRAINING_JOBS = (
    jobs.federated_training,
    jobs.federated_training_resume,
    jobs.federated_training_uniform,
    jobs.federated_site_training,
    jobs.centralized_training,
    jobs.rare_attack_training,
    train_and_score_from_files,
)


@pytest.fixture(scope="module")
def trained(spark, tables):
    def run_job(job):
        return job(spark, tables).toArrow().to_pandas()

    return dict(
        zip(
            TRAINING_JOBS,
            run_concurrently(spark, *(partial(run_job, job) for job in TRAINING_JOBS)),
        )
    )


def accuracy(predictions) -> float:
    return (predictions.actual == predictions.predicted).mean()


def mean_recall(predictions) -> float:
    return (
        (predictions.actual == predictions.predicted)
        .groupby(predictions.actual)
        .mean()
        .mean()
    )


def test_every_test_record_is_predicted_in_every_round(trained, tables):
    test_set = (
        run_sql(EXPECTED_SQL["prepare_datasets"], tables).to_pandas().query("is_test")
    )
    expected = sorted(zip(test_set.record_id, test_set.class_code))
    for job in TRAINING_JOBS[:-1]:
        predictions = trained[job]
        for _, round_predictions in (
            predictions.groupby("round_no")
            if "round_no" in predictions
            else [(3, predictions)]
        ):
            assert (
                sorted(zip(round_predictions.record_id, round_predictions.actual))
                == expected
            )


def test_label_skew_reduces_accuracy(trained):
    skewed_accuracy = accuracy(trained[jobs.federated_training].query("round_no == 3"))
    uniform_accuracy = accuracy(trained[jobs.federated_training_uniform])
    assert (
        skewed_accuracy >= 0.70
        and uniform_accuracy >= 0.87
        and uniform_accuracy > skewed_accuracy
    )


def test_resumed_run_continues_training_from_checkpoint(trained):
    rounds = (
        trained[jobs.federated_training_resume]
        .sort_values("record_id")
        .groupby("round_no")
    )
    restored_round = rounds.get_group(3)
    final_round = rounds.get_group(5)
    assert list(rounds.groups) == [3, 4, 5]
    assert accuracy(final_round) >= 0.65 and list(final_round.predicted) != list(
        restored_round.predicted
    )


def test_site_training_improves_saved_model(trained):
    baseline_accuracy = accuracy(
        trained[jobs.federated_training_resume].query("restored")
    )
    site_accuracy = accuracy(trained[jobs.federated_site_training])
    assert site_accuracy >= 0.88 and site_accuracy > baseline_accuracy


def test_centralized_training_returns_class_probabilities(trained):
    predictions = trained[jobs.centralized_training]
    probabilities = np.stack(predictions.probabilities)
    assert probabilities.sum(axis=1) == pytest.approx(1, abs=1e-9)
    assert probabilities.argmax(axis=1).tolist() == predictions.predicted.tolist()
    assert accuracy(predictions) >= 0.86 and mean_recall(predictions) >= 0.7


def test_class_weighted_training_detects_rare_attacks(trained):
    predictions = trained[jobs.rare_attack_training]
    assert accuracy(predictions) >= 0.85 and mean_recall(predictions) >= 0.78
    assert accuracy(predictions.query("actual >= 3")) >= 0.6


def test_trains_and_scores_from_raw_files(trained):
    predictions = trained[train_and_score_from_files]
    test_set = predictions.query("origin == 'test'")
    uploads = predictions.query("origin == 'upload'")
    assert (test_set.actual_label == test_set.predicted_label).mean() >= 0.7
    assert len(uploads) and uploads.actual_label.isna().all()
