"""Overwriting stored results must not create duplicates or affect unrelated data."""

import json
import random
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from tests.awkward_tables import make_record_line, write_fixed_tables, write_table
from tests.compare import assert_rows_equal
from vigilmesh.errors import ModelError
from vigilmesh.operators.network import Network
from vigilmesh.plans.federation.jobs import aggregate_client_updates
from vigilmesh.plans.ingest.jobs import load_connection_files, record_store
from vigilmesh.session import create_local_dataframe, new_scratch_dir
from vigilmesh.sources import tables as table_io
from vigilmesh.sources.confusion_files import ConfusionMatrixStore
from vigilmesh.sources.files import read_json, write_json
from vigilmesh.sources.models import ModelStore, read_networks
from vigilmesh.sources.versioned import KeyedTable, VersionedTable

LAYERS = (3, 4, 2)


def test_scratch_dir_defaults_to_session_checkpoint_dir(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", output)
    assert new_scratch_dir(session, "a").startswith(f"{output}/")
    assert new_scratch_dir(session, "a") != new_scratch_dir(session, "a")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "a")


def test_write_table_overwrites_table_but_not_unrelated_files(spark, output):
    table_io.write_table(spark.range(3), output)
    assert_rows_equal(table_io.write_table(spark.range(1), output), [(0,)])
    notes = Path(output, "notes.txt")
    notes.write_text("keep me")
    with pytest.raises(FileExistsError):
        table_io.write_table(spark.range(1), output)
    assert notes.exists()


def test_upsert_handles_snapshots_and_uncommitted_writes(spark, output):
    schema = "key int, value string"
    table = KeyedTable(spark, output, ["key"], schema, snapshot_every=2)
    assert_rows_equal(table.read(), [])
    for rows in ([(1, "a"), (2, "b")], [(2, "c")], [(1, "cut off")]):
        table.upsert(create_local_dataframe(spark, rows, schema))
    Path(output, "changes", "version=2", "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [(1, "a"), (2, "c")])
    for rows in ([(3, "d")], [(2, None)]):
        table.upsert(create_local_dataframe(spark, rows, schema))
    assert_rows_equal(table.read(), [(1, "a"), (2, None), (3, "d")])
    assert all(
        "version=3" in file or "version=4" in file for file in table.read().inputFiles()
    )


def test_upsert_resumes_from_snapshot_without_change_log(spark, output):
    VersionedTable(spark, f"{output}/snapshots").write(spark.range(2), version=31)
    table = KeyedTable(spark, output, ["id"])
    table.upsert(spark.range(1, 3))
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


def test_read_json_treats_truncated_file_as_missing(spark, tmp_path):
    path = str(tmp_path / "state.json")
    write_json(spark, path, {"name": "é"})
    assert read_json(spark, path) == {"name": "é"}
    for file in tmp_path.iterdir():
        file.write_bytes(b"")
    assert read_json(spark, path) is None


def test_model_store_ignores_uncommitted_versions(spark, output):
    store = ModelStore(spark, output, LAYERS)
    first, second, third = (Network.random(LAYERS, seed) for seed in range(3))
    for round_no, network in [
        (1, first),
        (2, first),
        (2, second),
        (2, third),
        (3, third),
    ]:
        store.save(round_no, network)
    for uncommitted_dir in ("round_no=2/version=2", "round_no=3/version=0"):
        Path(output, uncommitted_dir, "_SUCCESS").unlink()
    assert store.rounds() == [1, 2]
    assert np.array_equal(store.load(1).params, first.params)
    assert np.array_equal(store.load(2).params, second.params)
    with pytest.raises(ModelError, match="no saved model of round 3"):
        store.load(3)


def test_malformed_models_are_rejected(spark, output):
    store = ModelStore(spark, output, LAYERS)
    store.save(1, Network.random(LAYERS, 0))
    df = store.parameters()
    malformed_dfs = [
        df.where("NOT (layer = 2 AND kind = 'bias')"),
        df.union(df.where("layer = 2").selectExpr("3", "* EXCEPT (layer)")),
        df.withColumnsRenamed(
            {"out_idx": "swap", "in_idx": "out_idx", "swap": "in_idx"}
        ),
        df.selectExpr("* EXCEPT (param)", "double('nan') AS param"),
        df.where("round_no = 2"),
    ]
    for parameters in malformed_dfs:
        with pytest.raises(ModelError):
            read_networks(parameters, [1], LAYERS)


def test_confusion_store_keeps_latest_round_regardless_of_arrival_order(spark, output):
    store = ConfusionMatrixStore(spark, output)
    schema = (
        "run_id bigint, client_id bigint, round_no int, matrix array<array<bigint>>"
    )
    batches = [
        [(1, 0, 2, [[2]]), (1, 1, 1, [[1]]), (2**40, 0, 1, [[5]])],
        [(1, 0, 1, [[9]]), (1, 1, 3, [[3]]), (1, 1, 2, [[9]])],
    ]
    for rows in [*batches, batches[0]]:
        store.upsert(create_local_dataframe(spark, rows, schema))
    assert_rows_equal(
        store.read(), [(1, 0, 2, [[2]]), (1, 1, 3, [[3]]), (2**40, 0, 1, [[5]])]
    )
    assert_rows_equal(store.read(run_id=1, client_id=1), [(1, 1, 3, [[3]])])
    (file,) = Path(output).glob("run_id=1/client_id=1/*.json")
    assert json.loads(file.read_text()) == {"round_no": 3, "matrix": [[3]]}


def test_reloading_file_replaces_its_records_even_when_rejected(
    spark, tmp_path, output
):
    line = make_record_line(random.Random(0))
    batches = [
        [
            (1, 1, False, line),
            (1, 2, False, line),
            (2, 1, False, line),
            (3, 1, True, "bad"),
        ],
        [(1, 1, True, line), (3, 1, True, line), (4, 1, False, line)],
        [(4, 1, False, "bad")],
    ]
    for index, lines in enumerate(batches):
        input_dir = tmp_path / f"delivery-{index}"
        write_fixed_tables(input_dir)
        write_table(input_dir, "connection_lines", lines)
        records = load_connection_files(spark, str(input_dir), output)
    expected = [(1, 1, True), (2, 1, False), (3, 1, True)]
    assert_rows_equal(records.select("file_id", "line_no", "is_test"), expected)
    store = record_store(spark, output)
    assert_rows_equal(store.quarantined(), [(4, 1, False, "bad", "width")])
    assert_rows_equal(
        store.verdicts().select("file_id", "accepted"),
        [(f, f != 4) for f in range(1, 5)],
    )


def test_reaggregating_round_overwrites_only_that_round(spark, tmp_path, output):
    def make_update(update_id, round_no, value, n_examples=1):
        return (
            update_id,
            1,
            round_no,
            0,
            "linear",
            n_examples,
            [[value] * 205, [value] * 5],
            None,
        )

    batches = [
        [make_update(1, 1, 1.0), make_update(2, 2, 2.0)],
        [
            make_update(3, 2, 4.0),
            make_update(4, 1, 8.0, n_examples=0),
            make_update(5, 3, None),
        ],
    ]
    for index, updates in enumerate(batches):
        write_table(tmp_path / f"delivery-{index}", "client_updates", updates)
        models = aggregate_client_updates(
            spark, str(tmp_path / f"delivery-{index}"), output
        )
    assert_rows_equal(
        models.groupBy("round_no", "param").count(), [(1, 1.0, 210), (2, 4.0, 210)]
    )
    quarantine = KeyedTable(spark, f"{output}/invalid_updates", ["update_id"]).read()
    assert_rows_equal(
        quarantine.select("update_id", "fault"), [(4, "bad_count"), (5, "bad_value")]
    )
