"""Check jobs with exact results against DuckDB queries on column names, types and values."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import EXPECTED_SQL, assert_matches_sql
from vigilmesh.catalog import TABLE_JOBS

JOBS = {job.__name__: job for job in TABLE_JOBS}

# These jobs join to a growing table or assign row numbers, so large inputs use another code path.
SIZE_DEPENDENT_JOBS = (
    "attack_alarm_quality",
    "clean_login_log",
    "client_update_divergence",
    "cross_entropy_losses",
    "feature_correlations",
    "first_seen_values",
    "load_connection_files",
    "load_login_csv",
    "login_value_counts",
    "network_logits",
    "numeric_profile",
    "unmapped_labels",
    "validate_client_updates",
    "validate_uploads",
)

CASES = [
    *(("spark", "tables", job) for job in EXPECTED_SQL),
    *(("spark", "awkward_tables", job) for job in EXPECTED_SQL),
    *(("cramped", "awkward_tables", job) for job in SIZE_DEPENDENT_JOBS),
]


@pytest.fixture(scope="module")
def results(request):
    """Submit all selected cases to a thread pool, since one small job leaves most cores idle."""

    def run_job(job, session, folder):
        return JOBS[job](session, folder).toArrow()

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_items = [item for item in module_items if "results" in item.fixturenames]
    pool = ThreadPoolExecutor(4)
    yield {
        (session, folder, job): pool.submit(
            run_job,
            job,
            request.getfixturevalue(session),
            request.getfixturevalue(folder),
        )
        for session, folder, job in (
            item.callspec.params["case"] for item in selected_items
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql(request, results, case):
    _, folder, job = case
    result = results[case].result()
    assert result.num_rows > 0
    assert_matches_sql(result, job, request.getfixturevalue(folder))


def test_every_reference_query_has_a_job():
    assert set(EXPECTED_SQL) <= set(JOBS)
