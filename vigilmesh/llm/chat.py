"""Format and parse conversations for chat fine-tuning, using only native Spark expressions.

A message is ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Consecutive
turns with the same role are merged into one message, separated by ``<|im_sep|>``. Roles and texts
are escaped so that they never contain a control token: a backslash is inserted after any ``<``
that precedes a pipe or a backslash.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from vigilmesh.errors import InputError
from vigilmesh.functions.sql import literal
from vigilmesh.operators.lookups import make_lookup_joiner
from vigilmesh.operators.ordering import with_position
from vigilmesh.session import checkpoint

START = "<|im_start|>"
END = "<|im_end|>\n"
SEPARATOR = "<|im_sep|>"
ROLE_NEWLINE_TOKEN = "<|newline|>"

_TURN_ORDER = ["turn IS NULL", "turn", "role", "text"]


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_piece: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts.

    Returns ``conv_id``, ``piece``, ``n_pieces``, ``n_messages``, the ``formatted`` text, and its
    ``loss_spans``: the zero-based code point range of each ``trained_role`` text. A conversation
    with more than ``turns_per_piece`` turns is split across rows, each well-formed on its own.

    Null roles and texts are treated as empty. Null turns sort last, ties are broken by role and
    text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored.
    """
    if turns_per_piece < 1:
        raise InputError("a piece needs at least one turn")
    normalized_df = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    grouped = _assign_pieces(normalized_df, turns_per_piece).groupBy(
        "conversation", "piece", "n_pieces"
    )
    sorted_turns = f"sort_array(collect_list(struct({', '.join(_TURN_ORDER)})))"
    role = f"replace({_escape_markup('t.role')}, '\\n', {literal(ROLE_NEWLINE_TOKEN)})"
    escaped = f"""transform({sorted_turns}, t -> struct(
        concat({literal(START)}, {role}, '\\n') AS header,
        t.role = {literal(trained_role)} AS is_trained,
        array({_escape_markup("t.text")}) AS texts))"""
    message = (
        f"concat(m.header, array_join(m.texts, {literal(SEPARATOR)}), {literal(END)})"
    )
    return grouped.agg(
        expr(f"{_merge_consecutive_messages(escaped)} AS messages")
    ).selectExpr(
        "conversation.conv_id",
        "piece",
        "n_pieces",
        "size(messages) AS n_messages",
        f"array_join(transform(messages, m -> {message}), '') AS formatted",
        f"{_compute_loss_spans('messages')} AS loss_spans",
    )


def parse_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse each formatted text, adding its ``turns`` (role, text) and unescaped ``loss_text``."""
    messages = f"filter(split(formatted, {_regex_literal(START)}), (m, i) -> i > 0)"
    role = (
        f"replace(substring_index(m, '\\n', 1), {literal(ROLE_NEWLINE_TOKEN)}, '\\n')"
    )
    body = f"substring(left(m, length(m) - {len(END)}), instr(m, '\\n') + 1)"
    turn = (
        f"struct({_unescape_markup(role)} AS role, {_unescape_markup('part')} AS text)"
    )
    to_turns = f"m -> transform(split({body}, {_regex_literal(SEPARATOR)}, -1), part -> {turn})"
    span_text = _unescape_markup(
        "substring(formatted, span.start + 1, span.end - span.start)"
    )
    return formatted_df.withColumns(
        {
            "turns": expr(f"flatten(transform({messages}, {to_turns}))"),
            "loss_text": expr(
                f"array_join(transform(loss_spans, span -> {span_text}), '')"
            ),
        }
    )


def _assign_pieces(df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``piece`` and ``n_pieces``. Only oversized conversations need a distributed ranking."""
    oversized_df = checkpoint(
        df.groupBy("conversation").count().where(col("count") > max_turns)
    )
    single_piece_cols = {"piece": lit(0).cast("long"), "n_pieces": lit(1).cast("long")}
    if not oversized_df.count():
        return df.withColumns(single_piece_cols)
    joined_df = make_lookup_joiner(oversized_df, ["conversation"], "left")(df)
    ranked_df = with_position(
        joined_df.where("count IS NOT NULL"), _TURN_ORDER, ["conversation"]
    )
    split_df = ranked_df.selectExpr(
        *df.columns,
        f"position DIV {max_turns} AS piece",
        f"(count - 1) DIV {max_turns} + 1 AS n_pieces",
    )
    return (
        joined_df.where("count IS NULL")
        .drop("count")
        .withColumns(single_piece_cols)
        .unionByName(split_df)
    )


def _merge_consecutive_messages(messages: str) -> str:
    """Merge consecutive messages that have the same header."""
    previous = "try_element_at(done, -1)"
    merged = (
        f"struct(m.header, m.is_trained, concat({previous}.texts, m.texts) AS texts)"
    )
    return f"""aggregate(
        {messages},
        CAST(array() AS array<struct<header string, is_trained boolean, texts array<string>>>),
        (done, m) -> IF(
            {previous}.header = m.header,
            array_append(slice(done, 1, size(done) - 1), {merged}),
            array_append(done, m)))"""


def _compute_loss_spans(messages: str) -> str:
    """Compute the span of each trained text from a running total of text and markup lengths."""
    parts = f"""flatten(transform({messages}, m -> transform(m.texts, (text, i) -> struct(
        IF(i = 0, length(m.header), 0) AS before,
        length(text) AS size,
        IF(i = size(m.texts) - 1, {len(END)}, {len(SEPARATOR)}) AS after,
        m.is_trained))))"""
    span = "struct(seen.at + p.before AS start, seen.at + p.before + p.size AS end)"
    return f"""aggregate(
        {parts},
        struct(0 AS at, CAST(array() AS array<struct<start int, end int>>) AS spans),
        (seen, p) -> struct(
            seen.at + p.before + p.size + p.after AS at,
            IF(p.is_trained, array_append(seen.spans, {span}), seen.spans) AS spans),
        seen -> seen.spans)"""


def _regex_literal(text: str) -> str:
    return literal(rf"\Q{text}\E")


def _escape_markup(text: str) -> str:
    return rf"regexp_replace({text}, r'<(?=[|\\])', r'<\\')"


def _unescape_markup(text: str) -> str:
    return rf"regexp_replace({text}, r'<\\', '<')"
