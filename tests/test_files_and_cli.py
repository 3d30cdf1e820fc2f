"""Tests for raw file ingestion jobs and the CLI. All input files are synthetic."""

import gzip
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.awkward_tables import HEADER, make_record_line
from tests.compare import assert_rows_equal, to_sorted_rows
from vigilmesh.catalog import FOLDER_JOBS, TABLE_JOBS
from vigilmesh.cli import build_parser, main
from vigilmesh.domain import CLASSES
from vigilmesh.functions.text import NULL_MARKERS
from vigilmesh.operators.network import Network
from vigilmesh.operators.taxonomy import STANDARD_TAXONOMY
from vigilmesh.plans.logins.log import export_login_csv, load_login_folder
from vigilmesh.plans.scoring.uploads import prediction_store
from vigilmesh.session import create_local_dataframe
from vigilmesh.sources.csv_files import read_csv, write_csv
from vigilmesh.sources.text_files import HiddenFilesWarning, read_lines


def write_files(folder: Path, **files: list[str]) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return folder


def predict_with_reference(train_lines: list[str], test_lines: list[str]) -> list[str]:
    """Parse, encode, scale, train one round of a 41-16-5 network, and predict the test lines."""
    *columns, labels, _ = np.array(
        [line.split(",") for line in train_lines + test_lines]
    ).T
    for categorical_idx in (1, 2, 3):
        columns[categorical_idx] = np.unique(
            columns[categorical_idx], return_inverse=True
        )[1]
    x, n = np.column_stack([column.astype(float) for column in columns]), len(
        train_lines
    )
    x = (x - x[:n].mean(axis=0)) / np.where(np.ptp(x[:n], axis=0), x[:n].std(axis=0), 1)
    y = np.array([CLASSES.index(STANDARD_TAXONOMY.entries[label]) for label in labels])
    initial_model = [
        tensor
        for layer in Network.random((41, 16, 5), 42).tensors()
        for tensor in layer
    ]
    records = brute_force.Records(np.arange(n), np.zeros(n), x[:n], y[:n])
    model, _ = brute_force.run_federated_round(initial_model, records, round_no=1)
    return [
        CLASSES[code]
        for code in brute_force.forward_pass(model, x[n:])[-1].argmax(axis=1)
    ]


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a CLI command and reads its full result as an Arrow table."""

    def run_command(job: str, *flags: str, **options):
        result_path = tmp_path_factory.mktemp("command") / "result"
        option_args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([job, *flags, *option_args, f"--result={result_path}"])
        return pq.read_table(result_path)

    return run_command


def test_every_job_has_a_command_with_help(capsys):
    parser = build_parser()
    assert all(
        job.__name__ in parser.format_help() for job in (*TABLE_JOBS, *FOLDER_JOBS)
    )
    for job in (*TABLE_JOBS, *FOLDER_JOBS):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 700)
    ]
    write_files(tmp_path, long=lines)
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"a\r\nb"))
    expected = [
        ("long.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    expected += [("packed.gz", 1, "a"), ("packed.gz", 2, "b")]
    assert_rows_equal(read_lines(session, str(tmp_path)), expected)


def test_read_lines_uses_relative_paths_and_warns_on_hidden_files(spark, tmp_path):
    root = write_files(tmp_path / "in put", a=["top"], _c=["hidden"])
    for folder in ("day=1", "day=2", "feb/a b+c%20é"):
        write_files(root / folder, a=[folder])
    (root / "_SUCCESS").touch()
    with pytest.warns(HiddenFilesWarning, match=r"read: [^,]*/_c\.csv$"):
        lines_df = read_lines(spark, str(root))
    nested_rows = [
        (f"{folder}/a.csv", 1, folder) for folder in ("day=1", "day=2", "feb/a b+c%20é")
    ]
    assert_rows_equal(lines_df, [("a.csv", 1, "top"), *nested_rows])
    assert_rows_equal(read_lines(spark, f"{root}/day=*"), nested_rows[:2])
    assert_rows_equal(read_lines(spark, f"file://{root}/a.csv"), [("a.csv", 1, "top")])


def test_login_export_round_trips(spark, tables, tmp_path, output):
    exported_df = export_login_csv(spark, tables, str(tmp_path)).drop("log_id")
    loaded_df = load_login_folder(spark, str(tmp_path / "login_csv"), output)
    expected_df = exported_df.replace(list(NULL_MARKERS), None)
    assert_rows_equal(
        loaded_df.select(exported_df.columns), to_sorted_rows(expected_df)
    )


def test_unclosed_quotes_do_not_affect_other_lines(spark, tmp_path, output):
    lines = [
        "username,success\r",
        '"a\r',
        "",
        'b",yes\r',
        '"cut,no',
        "bob,no\r",
        '"cut,yes',
        "eve,",
    ]
    logins_df = load_login_folder(
        spark, str(write_files(tmp_path / "in", a=lines)), output
    )
    assert_rows_equal(
        logins_df.select("line_no", "username", "success"),
        [(2, "a\r\n\nb", "yes"), (6, "bob", "no"), (8, "eve", None)],
    )


def test_csv_overwrite_round_trips_arbitrary_text(spark, output):
    rng = random.Random(0)
    alphabet = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        " ",
        "\t",
        "#",
        "\0",
        "é",
        "\U0001f600",
        "NA",
        "x",
    ]
    rows = [
        tuple(
            "".join(rng.choices(alphabet, k=rng.randrange(6))) or None for _ in range(3)
        )
        for _ in range(3000)
    ]
    df = create_local_dataframe(spark, rows, "a string, b string, c string")
    write_csv(df.limit(5), output)
    write_csv(df, output)
    assert_rows_equal(read_csv(spark, output, df.schema), rows)


def test_schema_inference_ignores_null_markers(spark, tmp_path):
    write_files(
        tmp_path, table=["a,b,c d,e", "1,1,1,", "NA,2.5,2x,None", '-3,"nan",null,']
    )
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("a", "bigint"),
        ("b", "double"),
        ("c d", "string"),
        ("e", "double"),
    ]
    assert_rows_equal(
        df, [(1, 1.0, "1", None), (None, 2.5, "2x", None), (-3, None, None, None)]
    )


def test_profiles_csv_with_crlf_line_endings(run, tmp_path, output):
    lines = ["name,size\r", *(f'"two\nlines",{size}\r' for size in range(21))]
    report = run(
        "csv_profile_report",
        exports=write_files(tmp_path / "in", a=lines),
        output=output,
    )
    metrics = {(row["column_name"], row["metric"]): row for row in report.to_pylist()}
    assert metrics["size", "p50"]["number_value"] == 10
    assert metrics["name", "frequent"]["text_value"] == "two\nlines"


def test_raw_files_are_accepted_or_rejected_individually(run, tmp_path, output):
    line = make_record_line(random.Random(0), "satan")
    train_dir = write_files(
        tmp_path / "train", a=["", line], refused=[line, f"{line},1"]
    )
    test_dir = write_files(tmp_path / "test", a=[line])
    records = run(
        "load_connection_folders", train=train_dir, test=test_dir, output=output
    )
    assert to_sorted_rows(
        records.select(["file_id", "line_no", "is_test", "category"])
    ) == [
        ("test/a.csv", 1, True, "probe"),
        ("train/a.csv", 2, False, "probe"),
    ]


def test_exports_are_loaded_and_profiled_using_per_file_headers(run, tmp_path, output):
    exports_dir = write_files(
        tmp_path / "exports",
        monday=["username,login_attempts", "ana,1", '"cut,2'],
        tuesday=["login_attempts,username", "5,NA"],
    )
    logins = run("load_login_folder", exports=exports_dir, output=output)
    assert to_sorted_rows(logins.select(["file_id", "username", "login_attempts"])) == [
        ("monday.csv", "ana", 1),
        ("tuesday.csv", None, 5),
    ]
    malformed = pq.read_table(f"{output}/malformed_lines")
    assert to_sorted_rows(malformed) == [("monday.csv", 3, '"cut,2', "quoting")]
    assert to_sorted_rows(
        run("profile_csv_folder", exports=exports_dir, output=output)
    ) == [
        ("exports", "login_attempts", "long", 2, 0, 2, 1.0, 5.0, 3.0),
        ("exports", "username", "string", 2, 1, 1, None, None, None),
    ]


def test_train_and_score_end_to_end(spark, run, tmp_path, output):
    rng = random.Random(0)
    lines = [
        make_record_line(rng, rng.choice(["neptune", "normal", "satan"]))
        for _ in range(1540)
    ]
    train, test = lines[:1500], lines[1500:]
    folders = {
        "train": write_files(tmp_path / "train", a=train, refused=[train[0], "1,2"]),
        "test": write_files(tmp_path / "test", a=test),
        "uploads": write_files(
            tmp_path / "uploads", a=test, b=[make_record_line(rng, f2="gopher")]
        ),
    }
    rows = to_sorted_rows(
        run("train_and_score_folders", **folders, output=output, rounds=1, hidden=16)
    )
    test_rows, upload_rows = rows[:40], rows[40:]
    assert [row[:3] for row in upload_rows] == [
        ("upload", "a.csv", n) for n in range(1, 41)
    ]
    assert [row[4] for row in upload_rows] == [row[4] for row in test_rows]
    assert [row[4] for row in test_rows] == predict_with_reference(train, test)

    mtimes = {file: file.stat().st_mtime_ns for file in Path(output).rglob("*.parquet")}
    rerun_result = run(
        "train_and_score_folders", **folders, output=output, rounds=1, hidden=16
    )
    assert to_sorted_rows(rerun_result) == rows
    assert {
        file: file.stat().st_mtime_ns for file in Path(output).rglob("*.parquet")
    } == mtimes

    scores_path = f"{output}/uploads/round_1"
    scoring_options = {
        "uploads": folders["uploads"],
        "model": output,
        "output": scores_path,
    }
    write_files(folders["uploads"], a=[HEADER, test[7].rsplit(",", 2)[0]])
    rescored = run("score_upload_folder", "--headed", **scoring_options, round_no=1)
    assert to_sorted_rows(rescored.drop_columns("encoded")) == [
        ("a.csv", 2, test_rows[7][4])
    ]
    validation_df = prediction_store(spark, scores_path).verdicts()
    assert_rows_equal(
        validation_df.select("upload_id", "reason"),
        [("a.csv", None), ("b.csv", "unseen")],
    )
    with pytest.raises(SystemExit, match="no saved model of round 3"):
        run("score_upload_folder", **scoring_options, round_no=3)

    folders["uploads"] = write_files(tmp_path / "later", a=test[:3], c=test[:7])
    new_uploads_result = run(
        "train_and_score_folders", **folders, output=output, rounds=1, hidden=16
    )
    assert [(row[1], row[4]) for row in to_sorted_rows(new_uploads_result)[40:]] == [
        (name, row[4])
        for name, count in (("a.csv", 3), ("c.csv", 7))
        for row in test_rows[:count]
    ]
    assert set(Path(output, "models").rglob("*.parquet")) < set(mtimes)
