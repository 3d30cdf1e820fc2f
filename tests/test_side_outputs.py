"""Records excluded from a job's result must be written to its output directory with a reason."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.compare import EXPECTED_SQL, assert_rows_equal, to_sorted_rows, run_sql
from vigilmesh.plans.archive.jobs import (
    client_class_accuracy_report,
    read_accuracy_histories,
)
from vigilmesh.plans.partitioning.jobs import label_skew_partition
from vigilmesh.plans.scoring.jobs import score_uploads
from vigilmesh.plans.scoring.uploads import prediction_store
from vigilmesh.streaming.records import stream_ingest_connection_lines


def test_unreadable_result_files_are_reported(spark, awkward_tables, output):
    read_accuracy_histories(spark, awkward_tables, output)
    assert_rows_equal(
        pq.read_table(Path(output, "history_problems")),
        [(run, "unreadable" if run < 15 else "missing") for run in range(5, 24)],
    )
    readable = client_class_accuracy_report(spark, awkward_tables, output).where(
        "client_id = 2"
    )
    problems = pq.read_table(Path(output, "matrix_problems")).to_pydict()
    readable_runs = {row.run_id for row in readable.collect()}
    assert sorted([*readable_runs, *problems["run_id"]]) == list(range(24))
    assert set(problems["problem"]) == {"empty", "unreadable", "misshapen"}


def test_rejected_uploads_store_validation_results_and_quarantined_lines(
    spark, awkward_tables, output
):
    score_uploads(spark, awkward_tables, output)
    store = prediction_store(spark, output)
    query = EXPECTED_SQL["validate_uploads"]
    assert_rows_equal(store.verdicts(), to_sorted_rows(run_sql(query, awkward_tables)))
    rejected_query = f"SELECT upload_id, bad_lines FROM ({query}) WHERE NOT accepted"
    quarantined_counts = store.quarantined().groupBy("upload_id").count()
    assert_rows_equal(
        quarantined_counts, to_sorted_rows(run_sql(rejected_query, awkward_tables))
    )


def test_streamed_lines_are_parsed_or_quarantined(spark, awkward_tables, output):
    stream_ingest_connection_lines(spark, awkward_tables, output)
    stored = spark.read.parquet(f"{output}/lines/rows")
    batch_loaded = run_sql(EXPECTED_SQL["load_connection_files"], awkward_tables)
    loaded = stored.where("status = 'loaded'").select(batch_loaded.column_names)
    assert set(to_sorted_rows(loaded)) > set(to_sorted_rows(batch_loaded))
    quarantined = to_sorted_rows(
        stored.where("status != 'loaded'").select("file_id", "line_no", "line")
    )
    input_lines = run_sql(
        "SELECT file_id, line_no, line FROM connection_lines", awkward_tables
    )
    assert quarantined and set(quarantined) < set(to_sorted_rows(input_lines))


def test_single_client_partition_can_be_read(spark, awkward_tables, output):
    record_ids = label_skew_partition(
        spark, awkward_tables, output, client_id=2
    ).select("record_id")
    partition = pq.read_table(Path(output, "client_records", "client_id=2"))
    assert set(partition["category"].to_pylist()) == {"probe", "r2l"}
    assert_rows_equal(record_ids, to_sorted_rows(partition.select(["record_id"])))
