import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan, settings, table
from tillhouse.functions.values import floor_div
from tillhouse.operators import ordering

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
KEYED_SCHEMA = "key string, n int"


@pytest.fixture(scope="module")
def numbers():
    rng = random.Random(1)
    return [
        (rng.choice(["hot", "hot", "a", "", None]), n)
        for n in rng.sample(range(-300, 300), 250)
    ]


def test_running_totals_accumulate_across_range_partitions(spark, numbers):
    with settings(spark, NO_COALESCE_CONF):
        amounts = {"sum": F.col("n")}
        result_df = ordering.running_totals(
            table(spark, numbers, KEYED_SCHEMA), ["key"], [F.desc("n")], amounts
        )
    expected = [
        (
            key,
            n,
            sum(m for k, m in numbers if k == key and m >= n),
            sum(m for k, m in numbers if k == key),
        )
        for key, n in numbers
    ]
    assert_same_rows(result_df.select("key", "n", "sum", "sum_total"), expected)


def test_assigns_global_row_numbers(spark, numbers):
    with settings(spark, NO_COALESCE_CONF):
        result_df = ordering.numbered(
            table(spark, numbers, KEYED_SCHEMA), ["n"], "place"
        )
    assert_same_rows(
        result_df.select("place", "n"),
        enumerate(sorted(n for _, n in numbers), start=1),
    )


@pytest.mark.parametrize("width", [1, 20, 1000])
def test_finds_previous_row_across_buckets(spark, numbers, width):
    bucket = floor_div(F.col("n"), width)
    result_df = ordering.with_previous(
        table(spark, numbers, KEYED_SCHEMA), ["key"], ["n"], bucket
    )
    expected = [
        (key, n, max((m for k, m in numbers if k == key and m < n), default=None))
        for key, n in numbers
    ]
    assert_same_rows(result_df.select("key", "n", "previous.n"), expected)


def test_top_k_applies_partial_limit_before_shuffle(spark, numbers):
    top_df = ordering.top_k(
        table(spark, numbers, KEYED_SCHEMA).repartition(4), ["key"], [F.desc("n")], 2
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_first_rows_are_numbered_in_order(spark):
    df = table(spark, [("c", 1), ("a", 3), ("b", 2)], KEYED_SCHEMA)
    assert_same_rows(ordering.first_rows(df, 2, ["n"]), [(1, "c", 1), (2, "b", 2)])


def test_rows_are_repeated_in_blocks(spark):
    counts = [("none", 0), ("one", 1), ("block", 4), ("many", 11), ("unknown", None)]
    repeated_df = ordering.repeat_rows(
        table(spark, counts, KEYED_SCHEMA), "n", "copy", block=4
    )
    assert_same_rows(
        repeated_df, [(key, n, i + 1) for key, n in counts for i in range(n or 0)]
    )


def test_preceding_values_cross_block_boundaries_for_hot_key(spark):
    df = table(spark, [*(("a", n) for n in range(20)), ("b", 5)], KEYED_SCHEMA)
    with settings(spark, NO_COALESCE_CONF):
        result_df = ordering.with_preceding(df, ["key"], ["n"], "n", 2, block=3)
    expected = [
        ("a", n, [n - lag if n >= lag else None for lag in (1, 2)]) for n in range(20)
    ]
    assert_same_rows(result_df, [*expected, ("b", 5, [None, None])])


def test_row_numbering_avoids_second_shuffle_above_broadcast_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = get_executed_plan(
            ordering.numbered(spark.range(20_000), ["id"], "place")
        )
    assert "Exchange hashpartitioning" not in plan


def test_with_preceding_assigns_row_numbers_only_to_hot_keys(spark, monkeypatch):
    row_counts = []
    original_numbered = ordering.numbered

    def numbered_spy(df, *args):
        row_counts.append(df.count())
        return original_numbered(df, *args)

    monkeypatch.setattr(ordering, "numbered", numbered_spy)
    rows = [
        (key, n) for key, size in [(None, 5), ("a", 3), ("b", 2)] for n in range(size)
    ]
    result_df = ordering.with_preceding(
        table(spark, rows, KEYED_SCHEMA), ["key"], ["n"], "n", 1, block=3
    )
    assert_same_rows(result_df, [(key, n, [n - 1 if n else None]) for key, n in rows])
    assert row_counts == [5]
