"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random

from tests.llm.texts import make_documents_df, generate_text
from vigilmesh.llm.chat import (
    END,
    SEPARATOR,
    START,
    format_conversations,
    parse_conversations,
)
from vigilmesh.llm.corpus import SCHEMAS


def formatted(spark, rows, **options):
    turns_df = make_documents_df(spark, rows, SCHEMAS["conversations"])
    return parse_conversations(format_conversations(turns_df, **options))


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "😀"),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", "Hello"),
    ]
    (row,) = formatted(spark, rows).collect()
    assert row.formatted == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_sep|>😀<|im_end|>\n"
    )
    assert row.n_messages == 2
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Hello",
        "😀",
    ]


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(0)
    fragments = [
        START,
        END,
        SEPARATOR,
        "<|newline|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "$1",
        "é",
        "",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(6)
        ]
        for _ in range(200)
    ]
    rows = [
        (c, n, *turn)
        for c, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    for row, turns in zip(
        sorted(formatted(spark, rows).collect()), conversations, strict=True
    ):
        assert row.turns == turns
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert row.formatted.count(START) == row.n_messages


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = generate_text(0, 100_000)
    turns = [(0, None, None), (1, "assistant", "b"), (1, "user", "a"), (1, "user", "a")]
    rows = [
        (None, *turn) for turn in [(None, "assistant", long_text), *reversed(turns)]
    ]
    (row,) = formatted(spark, rows).collect()
    assert row.turns == [
        ("", ""),
        *(turn[1:] for turn in turns[1:]),
        ("assistant", long_text),
    ]
    assert (row.conv_id, row.loss_text) == (None, "b" + long_text)


def test_splits_long_conversation_into_bounded_chunks(session):
    rows = [(None, n // 10, "assistant", f"{n:03}") for n in range(250)] + [
        (2, 0, "user", "short")
    ]
    chunks = (
        formatted(session, rows, turns_per_piece=100)
        .orderBy("conv_id", "piece")
        .collect()
    )
    assert [(row.piece, row.n_pieces, len(row.turns)) for row in chunks] == [
        (0, 3, 100),
        (1, 3, 100),
        (2, 3, 50),
        (0, 1, 1),
    ]
    assert "".join(row.loss_text for row in chunks) == "".join(
        f"{n:03}" for n in range(250)
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    turns_df = spark.range(9).selectExpr(
        "id % 3 AS conv_id", "id AS turn", "'' AS role", "id AS text"
    )
    result_df = format_conversations(
        turns_df.selectExpr("*", "1 AS piece", "2 AS count")
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert result_df.count() == 3 and formatted(spark, []).count() == 0
