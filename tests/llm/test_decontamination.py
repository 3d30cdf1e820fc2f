import pytest

from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)
from vigilmesh.llm.corpus import read_corpus_table
from vigilmesh.llm.decontamination import drop_contaminated, flag_contamination
from vigilmesh.llm.queries import benchmark_leaks

# These benchmark questions are synthetic.
WORD_PROBLEM_TEMPLATE = (
    "{0} walks {2} {4} to the market with {1}, and on the way back {0} carries {3} apples. "
    "If the market were twice {2} {4} away, how far would {1} have to walk?"
)
BENCHMARK_ITEMS = [
    (1, WORD_PROBLEM_TEMPLATE.format("Tom", "Anna", 3, 12, "km")),
    (2, "which planet has the longest day?"),
    (3, "what is it?"),
    (4, "一辆火车每小时行驶60公里，请问它行驶三个小时之后一共走了多远的路程"),
    (None, generate_text("item without an id", 20)),
    (5, None),
    (6, ""),
    (2, "which planet has the longest day?"),
    (7, "which planet has the longest day?"),
    (8, generate_text("long item", 60)),
]
SWAPPED_NAME_TEMPLATE = WORD_PROBLEM_TEMPLATE.replace("back {0}", "back {1}")
INCONSISTENT_NUMBER_TEMPLATE = WORD_PROBLEM_TEMPLATE.replace("twice {2}", "twice 9")
CASES = {
    "verbatim": (BENCHMARK_ITEMS[0][1], [1], False),
    "shouted": ("!! ".join(BENCHMARK_ITEMS[0][1].upper().split()), [1], False),
    "other values": (
        WORD_PROBLEM_TEMPLATE.format("Mary Jo", "Li", "2,500.5", "twenty-one", "miles"),
        [1],
        True,
    ),
    "roles change midway": (
        SWAPPED_NAME_TEMPLATE.format("Mary", "Li", 5, 7, "miles"),
        [],
        False,
    ),
    "two people become one": (
        WORD_PROBLEM_TEMPLATE.format("Li", "Li", 5, 7, "miles"),
        [],
        False,
    ),
    "a number changes midway": (
        INCONSISTENT_NUMBER_TEMPLATE.format("Bo", "Li", 5, 7, "m"),
        [],
        False,
    ),
    "short item": ("Quiz: Which planet has the longest day", [2, 7], False),
    "too short to tell": ("what is it?", [], False),
    "no spaces": (BENCHMARK_ITEMS[3][1].replace("60", "85"), [4], True),
    "a long excerpt": (" ".join(BENCHMARK_ITEMS[-1][1].split()[20:33]), [8], False),
    "a short excerpt": (" ".join(BENCHMARK_ITEMS[-1][1].split()[20:32]), [], False),
    "an insertion": (
        BENCHMARK_ITEMS[0][1].replace("and on", "and later on"),
        [1],
        False,
    ),
}


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_documents_df(spark, items, "item_id long, text string")


def test_matches_items_only_with_consistent_slot_values(session):
    rows = [
        (name, f"{generate_text(1, 30)}\n{text}\n{generate_text(2, 30)}")
        for name, (text, *_) in CASES.items()
    ]
    flagged_df = flag_contamination(
        make_documents_df(session, rows, "case string, text string"),
        make_benchmark_df(session),
    )
    assert {
        row.case: (row.item_ids, row.reparameterised) for row in flagged_df.collect()
    } == {name: tuple(expected) for name, (_, *expected) in CASES.items()}


def test_keeps_edge_case_rows_and_drops_contaminated_regardless_of_id(spark):
    words = BENCHMARK_ITEMS[4][1].split()
    clean_rows = [
        *make_edge_case_rows(),
        (20, " ".join(words[:10])),
        (21, " ".join(words[10:])),
    ]
    contaminated_rows = [
        (6, BENCHMARK_ITEMS[4][1]),
        (None, BENCHMARK_ITEMS[0][1]),
        (9, f"{generate_text(3, 40_000)} {BENCHMARK_ITEMS[0][1]}"),
    ] * 2
    result_df = drop_contaminated(
        make_documents_df(spark, clean_rows + contaminated_rows).coalesce(1),
        make_benchmark_df(spark),
    )
    assert sort_rows(result_df.collect()) == sort_rows(clean_rows)


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_empty_benchmark_flags_nothing(spark, items):
    flagged_df = flag_contamination(
        make_documents_df(spark, [(1, "text")]), make_benchmark_df(spark, items)
    )
    assert flagged_df.collect() == [(1, "text", False, [], 0, False)]


def test_query_finds_all_verbatim_items_with_few_extra_matches(spark, tables):
    items = read_corpus_table(spark, tables, "benchmark").collect()
    docs = read_corpus_table(spark, tables, "documents")
    results = benchmark_leaks(spark, tables).join(docs, "doc_id").collect()
    verbatim_ids = [
        {item.item_id for item in items if item.text in row.text} for row in results
    ]
    assert all(ids <= set(row.item_ids) for row, ids in zip(results, verbatim_ids))
    assert (
        0
        < sum(row.contaminated for row in results)
        <= 1.1 * sum(map(bool, verbatim_ids))
    )
