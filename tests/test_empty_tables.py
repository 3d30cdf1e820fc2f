"""Without rows, a job gives its empty or zero result, or says plainly that it cannot fit."""

from functools import partial

import pytest

from tests.awkward_tables import make_edge_case_rows, write_fixed_tables, write_table
from tests.compare import EXPECTED_SQL, assert_matches_sql
from vigilmesh.catalog import TABLE_JOBS
from vigilmesh.session import run_concurrently

JOBS_REQUIRING_TRAINING_ROWS = {
    "attack_detection_rates",
    "backtest_run_on_deliveries",
    "centralized_training",
    "client_epoch_losses",
    "compare_models_on_uploads",
    "evaluate_saved_models",
    "federated_linear_training",
    "federated_settings_sweep",
    "federated_site_training",
    "federated_training",
    "federated_training_resume",
    "federated_training_uniform",
    "login_classification_report",
    "login_logistic_fit",
    "login_success_classifier",
    "network_logits",
    "prediction_changes",
    "prepare_datasets",
    "rare_attack_training",
    "score_headed_uploads",
    "score_uploads",
    "site_epoch_losses",
    "site_federation_gain",
    "site_local_training",
    "site_model_accuracy",
    "stream_score_connections",
    "train_and_evaluate_run",
    "train_and_score_from_files",
    "upload_threat_summary",
}
# Results that have rows for the table or its columns, and how many.
PROFILE_JOB_ROW_COUNTS = {
    "approx_distinct_counts": 7 + 13,
    "automatic_profile_report": 4 + 3 * 13,
    "numeric_profile": 8,
}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_fixed_tables(folder)
    for name in make_edge_case_rows():
        write_table(folder, name, [])
    return str(folder)


@pytest.fixture(scope="module")
def outcomes(spark, empty_tables):
    def attempt(job):
        try:
            return job.__name__, job(spark, empty_tables).toArrow()
        except Exception as error:
            return job.__name__, error

    return dict(run_concurrently(spark, *(partial(attempt, job) for job in TABLE_JOBS)))


@pytest.mark.parametrize("job", [job.__name__ for job in TABLE_JOBS])
def test_empty_input(outcomes, empty_tables, job):
    outcome = outcomes[job]
    if job in JOBS_REQUIRING_TRAINING_ROWS:
        assert isinstance(outcome, ValueError) and "training r" in str(outcome)
    elif isinstance(outcome, Exception):
        raise outcome
    elif job in EXPECTED_SQL and job not in PROFILE_JOB_ROW_COUNTS:
        assert_matches_sql(outcome, job, empty_tables)
    else:
        assert outcome.num_rows == PROFILE_JOB_ROW_COUNTS.get(job, 0)
