"""Small input tables of edge-case rows. All names, addresses and records are synthetic."""

import json
import random
from datetime import datetime, timedelta
from itertools import pairwise
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from vigilmesh.domain import DETECTOR_LAYERS, FEATURES
from vigilmesh.operators.taxonomy import STANDARD_TAXONOMY
from vigilmesh.sources.tables import SCHEMAS

START = datetime(2026, 2, 16, 22, 30)
HEADER = ",".join(FEATURES)

# Strings that sort differently by code point than in UTF-16 or any locale collation, and strings
# that would break out of an SQL string literal if left unescaped.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "Zed",
    "zed",
    "é",
    "ｚ",
    "\U0001f600",
    "o'x\\",
    "${env:HOME}",
    "a\0b",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<array<float>>": pa.list_(pa.list_(pa.float32())),
}
_LABELS = ["neptune", "normal", "satan", "imap", "rootkit"]


def write_table(
    tables_dir: Path | str, name: str, rows: list[tuple] | pa.Table, part: int = 0
) -> None:
    """Write rows as one Parquet part file of an input table."""
    if not isinstance(rows, pa.Table):
        fields = [column.split() for column in SCHEMAS[name].split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, r, strict=True)) for r in rows], schema
        )
    table_path = Path(tables_dir, f"{name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_path / f"part-{part}.parquet")


def write_fixed_tables(tables_dir: Path | str) -> None:
    write_table(tables_dir, "attack_taxonomy", list(STANDARD_TAXONOMY.entries.items()))
    write_table(tables_dir, "model_params", model_params())


def write_edge_case_tables(tables_dir: Path) -> None:
    """Write the fixed tables, then each edge-case table shuffled and split into two part files."""
    write_fixed_tables(tables_dir)
    for name, rows in make_edge_case_rows().items():
        for part in range(2):
            write_table(tables_dir, name, rows[part::2], part)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    builders = [
        connections,
        connection_lines,
        upload_lines,
        client_updates,
        client_evaluations,
        eval_outputs,
        result_files,
        auth_logs,
        net_sessions,
        csv_lines,
    ]
    tables = {builder.__name__: builder(random.Random(7)) for builder in builders}
    for rows in tables.values():
        random.Random(11).shuffle(rows)
    return tables


def make_features(rng: random.Random, label: str = "normal", **overrides) -> list:
    """Generate feature values that correlate with the label."""
    label_index = _LABELS.index(label) if label in _LABELS else 0
    values = {name: rng.choice([0, 0, 1, 7]) for name in FEATURES}
    values |= {
        name: rng.choice([0.0, 0.25, 1.0]) for name in FEATURES[24:31] + FEATURES[33:]
    }
    values |= {
        "f1": rng.choice(["tcp", "udp", "TCP"]),
        "f2": rng.choice(["http", "smtp", "ftp "]),
        "f3": ["S0", "SF", "REJ", "SF", "SF"][label_index],
        "f4": rng.choice([0, 300, 2**33 + rng.randrange(1000)]),
        "f19": 0,
        "f20": 5,
        "f22": 40 * label_index + rng.randrange(30),
        "f24": 0.1,
    }
    return list((values | overrides).values())


def make_record_line(rng: random.Random, label: str = "normal", **overrides) -> str:
    return ",".join(map(str, [*make_features(rng, label, **overrides), label, 20]))


def model_params() -> list[tuple]:
    rng = random.Random(3)
    return [
        (round_no, layer, kind, out_idx, in_idx, rng.uniform(-0.3, 0.3))
        for round_no in range(4)
        for layer, (n_in, n_out) in enumerate(pairwise(DETECTOR_LAYERS), start=1)
        for kind, width in (("weight", n_in), ("bias", 1))
        for out_idx in range(n_out)
        for in_idx in range(width)
    ]


def connections(rng: random.Random) -> list[tuple]:
    base_cases = [
        (rng.choice(_LABELS[:4] + ["normal"]), rng.random() < 0.3, {})
        for _ in range(400)
    ]
    edge_cases = [
        *(("normal", False, {"f2": text}) for text in EDGE_CASE_STRINGS),
        *(
            (label, is_test, {})
            for label in (None, "", "Normal", " smurf")
            for is_test in (False, True)
        ),
        *(
            (text, False, {"f2": "only_with_unknown_labels"})
            for text in EDGE_CASE_STRINGS
        ),
        *(("satan", False, {"f25": value}) for value in (None, nan, inf, -inf, -0.0)),
        *(("normal", True, {name: None}) for name in ("f0", "f1", "f3", "f40")),
        ("rootkit", True, {"f2": "only_in_test", "f19": 3, "f0": -4}),
        ("worm", True, {}),
        (None, False, {"f5": -(2**63), "f20": 9, "f6": None}),
    ]
    rows = []
    for index, (label, is_test, overrides) in enumerate(base_cases + edge_cases):
        site_id = 1 if index % 2 else rng.choice([2, 3, -(2**40), 2**40 + index])
        timestamp = (
            None if index % 41 == 0 else START + timedelta(minutes=rng.randrange(5000))
        )
        record_id = (index - 50) * (2**40 + 1)
        rows.append(
            (
                record_id,
                site_id,
                is_test,
                timestamp,
                *make_features(rng, label, **overrides),
                label,
                3,
            )
        )
    return rows + [(row[0] + 1, *row[1:]) for row in rows[:5] + rows[-12:]]


def connection_lines(rng: random.Random) -> list[tuple]:
    return [
        (file_id, line_no, file_id % 3 == 1, line)
        for file_id, line_no, line in _to_file_rows(rng, _make_record_files(rng))
    ]


def upload_lines(rng: random.Random) -> list[tuple]:
    def make_feature_line(**overrides) -> str:
        return ",".join(map(str, make_features(rng, **overrides)))

    header_cases = [
        [
            HEADER,
            make_feature_line(),
            "",
            None,
            make_feature_line(f40="1e-3"),
            make_feature_line(f2=""),
        ],
        [HEADER],
        [HEADER, make_feature_line(), HEADER],
        [HEADER, make_feature_line(f2="gopher")],
        [HEADER, make_feature_line(f40="0.5\n")],
        [HEADER, make_feature_line(f40="1e999")],
        [HEADER, make_record_line(rng)],
        [HEADER.upper(), make_feature_line()],
        ["", HEADER, make_feature_line()],
        [make_record_line(rng, f2="gopher", f4="x"), "too,short"],
    ]
    return _to_file_rows(rng, _make_record_files(rng) + header_cases)


def client_updates(rng: random.Random) -> list[tuple]:
    def make_tensors(sizes=(205, 5), last_value=0.5, scale=1.0):
        values = [[scale * rng.uniform(-1, 1) for _ in range(size)] for size in sizes]
        values[-1][-1] = last_value
        return values

    mlp_sizes = (2624, 64, 2048, 32, 160, 5)
    messages = [
        *(
            (1, 1, client, "linear", rng.randrange(1, 900), make_tensors())
            for client in range(40)
        ),
        *((1, 1, 0, "linear", 10 + version, make_tensors()) for version in range(15)),
        (1, 1, 1, "linear", 5, make_tensors(last_value=nan)),
        (1, 2, 0, "linear", 5, make_tensors(last_value=3e38)),
        (1, 2, 0, "linear", 2**40, make_tensors()),
        (2, 1, 0, "linear", 5, make_tensors()),
        (2, 1, 0, "mlp", 5, make_tensors(mlp_sizes)),
        (2, 3, 0, "mlp", 5, make_tensors(mlp_sizes)),
        (2, 3, 1, "mlp", 9, make_tensors(mlp_sizes)),
        (2, 3, 2, "linear", 9, make_tensors(last_value=0.0, scale=0.0)),
        *((3, 1, 0, arch, 5, make_tensors()) for arch in (None, "MLP", "mlp", "")),
        *((3, 1, 1, "linear", count, make_tensors()) for count in (None, 0, -3)),
        *(
            (3, 1, 2, "linear", 0, make_tensors(last_value=value))
            for value in (None, nan, inf, -inf)
        ),
        *(
            (3, 1, 3, "linear", 5, [[value] + [0.0] * 204, [0.0] * 5])
            for value in (None, nan)
        ),
        *(
            (3, 1, 4, "mlp", 5, make_tensors(mlp_sizes, last_value=value))
            for value in (None, -inf)
        ),
        *(
            (3, 2, 0, "linear", 5, tensors)
            for tensors in (None, [], [[]], [make_tensors()[0], None])
        ),
        *(
            (3, 2, 1, "linear", 5, make_tensors(sizes))
            for sizes in ((5, 205), (210,), (205, 5, 1))
        ),
    ]
    rows = [(2**40 + index, *message, None) for index, message in enumerate(messages)]
    return rows + rows[::5] + rows[:1] * 20


def client_evaluations(rng: random.Random) -> list[tuple]:
    reports = [
        *(
            (1, round_no, client, rng.random(), rng.randrange(1, 99), rng.random())
            for round_no in (1, 2, 4, 7)
            for client in [*range(12), 3, 3]
        ),
        (1, 2, 0, nan, 5, None),
        (1, 5, 77, 0.3, 0, inf),
        (2, 1, 0, 1.0, None, 0.5),
        (2, 2, 0, -inf, 4, 0.5 + 1e-13),
        (2, 3, 0, None, -4, 0.5 - 1e-13),
        (4, 1, 0, 0.2, 3, nan),
    ]
    rows = [(2**40 + index, *report, START) for index, report in enumerate(reports)]
    return rows + rows[::4]


def eval_outputs(rng: random.Random) -> list[tuple]:
    def make_logits():
        return [rng.randrange(-4, 5) / 2 for _ in range(5)]

    invalid_logits = [None, [], make_logits()[:4], [*make_logits(), 0.0]]
    invalid_logits += [[*make_logits()[:4], value] for value in (None, nan, inf, -inf)]
    outputs = [
        *((1, 1, 0, rng.randrange(5), make_logits()) for _ in range(200)),
        *(
            (1, 2, client, rng.randrange(3), make_logits())
            for client in (0, 1)
            for _ in range(32)
        ),
        *((1, 3, 0, 1, logits) for logits in invalid_logits),
        *((1, 3, 0, label, make_logits()) for label in (None, -1, 5, 2**40)),
        (2, 1, -5, 4, [3e38, -3e38, 0.0, 1.0, -3e38]),
        (2, 1, -5, 0, [2000.0, 1999.0, -0.0, 0.0, 2000.0]),
        (2, 2, -5, 1, [0.0, -0.0, 0.0, 0.0, 0.0]),
        (2**40, 1, 2**40, 1, [0.0, 9.0, 0.0, 0.0, 0.0]),
    ]
    return [(rng.getrandbits(63) - 2**62, *output) for output in outputs]


def result_files(rng: random.Random) -> list[tuple]:
    def make_matrix_json(first_cell="3.0", n_rows=5):
        cells = [
            [float(rng.randrange(9) * (col < 4)) for col in range(5)]
            for _ in range(n_rows)
        ]
        cells[0][0] = "FIRST"
        return json.dumps(cells, indent=rng.choice([None, 1])).replace(
            '"FIRST"', first_cell
        )

    cells = [
        "7",
        "1e2",
        "-0.0",
        "2.5",
        "-1",
        "null",
        '"3"',
        "NaN",
        "01",
        "+1",
        "1.",
        "[1]",
        "1,1",
    ]
    matrices = [make_matrix_json(cell) for cell in [*cells, "1e30", "1e-30", "true"]]
    matrices += [
        None,
        "",
        make_matrix_json(n_rows=4),
        make_matrix_json()[:-3],
        make_matrix_json() + "x",
        f" \n{make_matrix_json()}\r\n",
    ]
    matrices += [json.dumps([[0] * 5] * 5), make_matrix_json() * 2]
    histories = [
        "[]",
        "[ ]",
        " [0.5 ,\n1, -2e-1, 7.5] ",
        json.dumps([0.25] * 3000),
        "[1]\n",
    ]
    histories += [None, "", "[0.5", "[0.5,]", "[null]", '["0.5"]', "[[0.5]]"]
    histories += ["[NaN]", "0.5", "[1]x"]
    client_ids = ["0", "007", "-1", "9" * 18, "9" * 19, ""]
    file_names = [f"confusion_client_{client_id}.json" for client_id in client_ids]
    file_names += [
        "old_confusion_client_1.json",
        "confusion_client_1.json\n",
        "ACCURACY_HISTORY.JSON",
    ]
    next_day = START + timedelta(days=1)
    files = [
        *(
            (run, "confusion_client_2.json", next_day, body)
            for run, body in enumerate(matrices)
        ),
        *(
            (run, "confusion_client_2.json", START, make_matrix_json())
            for run in range(len(matrices))
        ),
        *(
            (run, "accuracy_history.json", next_day, "[0.125]")
            for run in range(len(histories))
        ),
        *(
            (run, "accuracy_history.json", next_day, body)
            for run, body in enumerate(histories)
        ),
        *((0, name, START, make_matrix_json()) for name in file_names),
    ]
    return [(version, *file) for version, file in enumerate(files)]


def auth_logs(rng: random.Random) -> list[tuple]:
    usernames = [
        *EDGE_CASE_STRINGS,
        None,
        'a,"b"',
        "two\r\nlines\r",
        "NA",
        "#x",
        " pad\t",
        "x" * 3000,
        '"',
    ]
    ip_addresses = [
        None,
        "",
        "192.0.2.10",
        "192.0.2.9",
        "2001:db8::1",
        "not an address",
    ]
    dirty_success_values = [
        " Yes\u3000",
        "\xa0NO\t",
        "no\r",
        "\x85yes",
        "y es",
        "",
        None,
        "\u200byes",
        "ＮＯ",
    ]
    rows = []
    for index in range(300):
        attempts = rng.randrange(1, 6)
        failed_attempts = rng.randrange(attempts + 1)
        success = (
            "yes" if (failed_attempts < attempts) == (rng.random() < 0.9) else "no"
        )
        rows.append(
            (
                (index - 3) * 2**35,
                rng.choice(["2026-02-16 10:00:00", "", None, "yesterday"]),
                "root" if index % 3 == 0 else rng.choice(usernames),
                rng.choice(ip_addresses),
                None if index % 37 == 0 else attempts,
                failed_attempts,
                rng.choice(dirty_success_values) if index % 5 == 0 else success,
            )
        )
    return rows + [(row[0] + 1, *row[1:]) for row in rows[:9]]


def net_sessions(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice([f"S{index}", f"S{index}", None]),
            rng.choice(["TCP", "TCP", "tcp", "", None]),
            "None" if index % 2 else None,
            rng.choice([*EDGE_CASE_STRINGS, "one more", "and another", None]),
            [512, 40, 9000][index] if index < 3 else None,
            rng.randrange(14),
            None,
            rng.choice(
                [
                    nan,
                    inf,
                    -inf,
                    None,
                    0.0,
                    -0.0,
                    -1.0,
                    100 * rng.random(),
                    rng.random(),
                ]
            ),
            0.5 if index == 7 else None,
            1_771_200_000 + rng.randrange(100_000) + 604_800 * (index % 4) ** 2,
            7,
            None if index % 2 else rng.randrange(2),
            rng.choice([None, None, "long " * 400]),
        )
        for index in range(150)
    ]
    return rows + rows[20:30] * 2 + [(None,) * 13] * 4


def csv_lines(rng: random.Random) -> list[tuple]:
    counts = [
        "+7",
        "-0",
        "1.0",
        " 1",
        "9223372036854775807",
        "9223372036854775808",
        "٣",
        '"4"',
    ]
    login_files = [
        [
            "timestamp,username,ip_address,login_attempts,failed_attempts,success",
            *(
                f"noon,user{index},192.0.2.1,{count},0,yes"
                for index, count in enumerate(counts)
            ),
            *(
                f't,{marker},"{marker}",1,{marker}, no '
                for marker in ("", "NA", "N/A", "None", "none")
            ),
            *['t,"a,""b""",192.0.2.1,1,0,""""'] * 30,
            't,"' + 'very long, "" ' * 3000 + '",192.0.2.1,1,0,no',
            *('t,u,i,1,0,"cut', 't,u"u,i,1,0,no', 't,"u"u,i,1,0,no', 't, "u",i,1,0,no'),
            *("t,u,i,1,0", "t,u,i,1,0,no,", "", None, ",,,,,"),
        ],
        ['"success",username,username,Timestamp,extra', "yes,first,second,noon,1e3"],
        ['"username,success', "nobody,yes"],
        [None, "username", "nobody"],
        ["never_filled"],
    ]
    session_files = [
        [
            "whole,huge,real,beyond,blank,,NA,Whole",
            "1,1,1.5,1,NA,x,y,z",
            "-2,2,2e1,2,,x,y,z",
        ],
        ["beyond,huge,whole,line_no", "1e999,99999999999999999999,nan,4", ".5,3,+3,4"],
    ]
    datasets = (
        ["logins"] * len(login_files) + ["sessions"] * len(session_files) + ["Logins"]
    )
    return [
        (file_id, line_no, datasets[file_id], line)
        for file_id, line_no, line in _to_file_rows(
            rng, [*login_files, *session_files, ["username", "x"]]
        )
    ]


def _make_record_files(rng: random.Random) -> list[list[str | None]]:
    def make_valid_lines(count: int) -> list[str]:
        return [make_record_line(rng, rng.choice(_LABELS)) for _ in range(count)]

    invalid_numbers = [
        "12kb",
        "3d",
        "NaN",
        "",
        " 1",
        "1.",
        ".5",
        "1e999",
        "9" * 400,
        "0x1",
        "٣",
        "1\n",
    ]
    return [
        [
            *make_valid_lines(150),
            None,
            "",
            make_record_line(rng, f0="+1.5E2", f40="-0", f5="0" * 350 + "1"),
        ],
        [*make_valid_lines(40), *make_valid_lines(1) * 2],
        [make_record_line(rng, f2="brand_new"), make_record_line(rng) + "unchecked"],
        [None, ""],
        *(
            [*make_valid_lines(1), make_record_line(rng, f4=text)]
            for text in invalid_numbers
        ),
        *([make_record_line(rng, **{name: "x"})] for name in ("f0", "f40")),
        *([make_record_line(rng, **{name: ""})] for name in ("f1", "f2", "f3")),
        [
            make_record_line(rng, label)
            for label in ("zzz", "Normal", "zzz", "", "\U0001f600", "ｚ")
        ],
        [
            make_record_line(rng, "zzz", f9="?"),
            " ",
            make_record_line(rng) + ",",
            ",".join("1" * 42),
        ],
    ]


def _to_file_rows(rng: random.Random, files: list[list[str | None]]) -> list[tuple]:
    """Flatten files into (file_id, line_no, line) rows and duplicate a random third of them."""
    rows = [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, start=1)
    ]
    return rows + rng.sample(rows, len(rows) // 3)
