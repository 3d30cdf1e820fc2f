from collections import Counter

import pytest

from tests.compare import assert_rows_equal, to_sorted_rows
from vigilmesh.functions.sql import literal
from vigilmesh.functions.numbers import random_key
from vigilmesh.operators.lookups import Lookup, lookup_join
from vigilmesh.operators.ordering import (
    get_latest_records,
    with_running_totals,
    with_shuffled_position,
)
from vigilmesh.session import BROADCAST_BYTES, TASK_ROWS


def skewed(session):
    """Return a skewed DataFrame where half the rows have key 0 and a tenth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 37 END AS key"
    return session.range(900, numPartitions=6).selectExpr(
        "id", key_expr, "id * 7919 % 13 AS amount"
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_window_function(cramped, by):
    df = skewed(cramped)
    partition_clause = "PARTITION BY key" if by else ""
    expected_df = df.selectExpr(
        "*",
        f"sum(amount) OVER ({partition_clause} ORDER BY -amount, id) - amount",
        f"sum(amount) OVER ({partition_clause})",
    )
    totals_df = with_running_totals(df, {"amount": "amount"}, ["-amount", "id"], by)
    assert_rows_equal(totals_df, to_sorted_rows(expected_df))


def test_random_order_of_large_group_is_distributed_and_deterministic(spark, cramped):
    shuffled_df = with_shuffled_position(cramped.range(900), ["id"], seed=1)
    rows = to_sorted_rows(shuffled_df.selectExpr("*", "spark_partition_id()"))
    assert sorted(position for _, position, _, _ in rows) == list(range(900))
    assert len({partition_id for *_, partition_id in rows}) == 3
    repartitioned_df = with_shuffled_position(
        spark.range(900).repartition(5), ["id"], seed=1
    )
    assert_rows_equal(repartitioned_df, [row[:3] for row in rows])


@pytest.mark.parametrize("sort_rows", [1000, 50])
def test_random_order_matches_window_function_with_null_and_duplicate_keys(
    spark, sort_rows
):
    session = spark.newSession()
    session.conf.set("spark.vigilmesh.sortRows", sort_rows)
    df = skewed(session).selectExpr("nullif(id % 70, 3) AS id", "key")
    order_clause = f"ORDER BY {random_key(1, ['key', 'id'])}, id"
    expected_df = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY key {order_clause}) - 1",
        "count(*) OVER (PARTITION BY key)",
    )
    assert_rows_equal(
        with_shuffled_position(df, ["id"], 1, ["key"]), to_sorted_rows(expected_df)
    )


def test_get_latest_records_deduplicates_identical_rows(spark):
    df = spark.sql(
        "VALUES (1, 1, 'a'), (1, 2, 'b'), (1, 2, 'b'), (2, 1, NULL) AS t(k, at, v)"
    )
    assert_rows_equal(
        get_latest_records(df, ["k"], ["at"]), [(1, 2, "b"), (2, 1, None)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(cramped, how):
    df = skewed(cramped)
    lookup_df = cramped.range(0, 60, 2).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how),
        to_sorted_rows(df.join(lookup_df, "key", how)),
    )


def test_lookup_join_broadcasts_only_small_lookups_and_salts_hot_keys(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set(TASK_ROWS.setting, 10)
    df = session.range(1200, numPartitions=60).selectExpr("0L AS key")
    lookup_df = session.range(5).toDF("key")

    lookup_join(df, lookup_df, ["key"], "left").explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    session.conf.set(BROADCAST_BYTES.setting, 100)
    salted_df = lookup_join(df, lookup_df, ["key"], "left")
    salted_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    partition_sizes = Counter(
        to_sorted_rows(salted_df.selectExpr("spark_partition_id()"))
    )
    assert partition_sizes.total() == 1200 and max(partition_sizes.values()) <= 1200 / 5


def test_empty_lookup_returns_null(spark):
    empty_lookup = Lookup.from_table(spark.range(0).selectExpr("id", "'x'"))
    assert_rows_equal(empty_lookup.apply(spark.range(1), "id", "found"), [(0, None)])


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\",
        "${env:HOME}",
        "a\nb\0",
        "\U0001f600",
        -(2**63),
        1e-320,
        0.1,
        True,
    ]
    values += [float("-inf"), None, [1, 2]]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
