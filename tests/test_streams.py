"""Streaming jobs must match the batch result regardless of arrival order and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from tests.awkward_tables import make_edge_case_rows, write_fixed_tables, write_table
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.work import measured
from vigilmesh.catalog import TABLE_JOBS
from vigilmesh.errors import ModelError
from vigilmesh.plans.scoring.jobs import publish_detector
from vigilmesh.session import run_concurrently
from vigilmesh.streaming.batch_log import BatchLog
from vigilmesh.streaming.counts import stream_login_outcomes
from vigilmesh.streaming.records import stream_score_connections
from vigilmesh.streaming.runner import Pace

STREAMING_JOBS = {
    job.__name__: job for job in TABLE_JOBS if job.__name__.startswith("stream_")
}


@pytest.fixture(scope="module")
def interrupted(spark, awkward_tables, tmp_path_factory):
    """Return each stream's result after three micro-batches: the second replayed, the third late."""
    base_dir = tmp_path_factory.mktemp("streams")
    write_fixed_tables(base_dir)
    model = publish_detector(spark, awkward_tables, str(base_dir / "model"))

    def write_input_part(part: int) -> None:
        for name, rows in make_edge_case_rows().items():
            write_table(base_dir, name, rows[part::3], part)

    def run_stream(name: str):
        options = {"model": model} if name == "stream_score_connections" else {}
        trigger = Pace(files_per_batch=1)
        return STREAMING_JOBS[name](
            spark, str(base_dir), str(base_dir / name), pace=trigger, **options
        ).toArrow()

    write_input_part(0)
    write_input_part(1)
    run_concurrently(spark, *(partial(run_stream, name) for name in STREAMING_JOBS))
    # Delete the last commit log entry to simulate a crash between writing and committing a batch.
    for name in STREAMING_JOBS:
        for commit_file in ("1", ".1.crc"):
            Path(base_dir, name, "stream_progress", "commits", commit_file).unlink()
    write_input_part(2)
    for late_file in base_dir.glob("*.parquet/part-2.parquet"):
        os.utime(late_file, (0, 1e9))
    return dict(
        zip(
            STREAMING_JOBS,
            run_concurrently(
                spark, *(partial(run_stream, name) for name in STREAMING_JOBS)
            ),
        )
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_result_after_restart(interrupted, awkward_tables, name):
    assert_matches_sql(interrupted[name], name, awkward_tables)


def test_streams_restore_session_config_and_stop_queries(spark, interrupted):
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert not spark.streams.active


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, output):
    rows = make_edge_case_rows()["auth_logs"]
    write_table(tmp_path, "auth_logs", rows[:100])
    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(interval="1 second")
        future = pool.submit(
            stream_login_outcomes, spark, str(tmp_path), output, trigger
        )

        def wait_for_batch(batch_no: int) -> None:
            deadline = time.monotonic() + 120
            while not Path(
                output, "stream_progress", "commits", str(batch_no)
            ).exists():
                assert not future.done() and time.monotonic() < deadline
                time.sleep(0.1)

        try:
            wait_for_batch(0)
            write_table(tmp_path / "staging", "auth_logs", rows[100:], part=1)
            new_file = "auth_logs.parquet/part-1.parquet"
            (tmp_path / new_file).hardlink_to(tmp_path / "staging" / new_file)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(future.result(), "stream_login_outcomes", str(tmp_path))


def test_batch_log_reads_only_batches_with_matching_keys(spark, output):
    log = BatchLog(spark, output, ["id"], spark.range(0).schema, merge_every=2)
    for batch_no, key in enumerate([7, 8, 9, 7, 9, 7]):
        key_history = log.append_and_recall(
            spark.range(key, key + 1).coalesce(1), batch_no
        )
    assert_rows_equal(key_history, [(7, 0), (7, 3), (7, 5)])
    assert len([file for file in key_history.inputFiles() if "/rows/" in file]) == 3


HOT_KEYS = {
    "stream_round_metrics": (
        "client_evaluations",
        lambda n: (n, 1, 1, n, n / 7, n, 0.5, None),
    ),
    "stream_federated_average": (
        "client_updates",
        lambda n: (n, 1, 1, n, "linear", 1 + n % 5, [[n / 8] * 205, [1.0] * 5], None),
    ),
    "stream_ingest_connection_lines": (
        "connection_lines",
        lambda n: (1, n, False, "short"),
    ),
}


def test_micro_batch_does_not_rescan_hot_key_history(spark, tmp_path):
    write_fixed_tables(tmp_path)

    def write_and_process(name: str, parts: dict[int, range | tuple]):
        table, make_row = HOT_KEYS[name]
        for part, row_ids in parts.items():
            write_table(tmp_path, table, list(map(make_row, row_ids)), part)
        return STREAMING_JOBS[name](
            spark, str(tmp_path), str(tmp_path / name), Pace(files_per_batch=1)
        )

    history = {part: range(500 * part, 500 * part + 500) for part in range(19)}
    run_concurrently(
        spark, *(partial(write_and_process, name, history) for name in HOT_KEYS)
    )
    for name in HOT_KEYS:
        with measured(spark) as metrics:
            result = write_and_process(name, {19: (3, 9500, 9501)})
        assert metrics["read"] < 2500
        assert_matches_sql(result, name, str(tmp_path))


def test_scoring_stream_fails_fast_without_model(
    spark, awkward_tables, tmp_path, output
):
    with pytest.raises(ModelError):
        stream_score_connections(
            spark, awkward_tables, output, model=str(tmp_path / "nothing")
        )
    assert not Path(output).exists()
