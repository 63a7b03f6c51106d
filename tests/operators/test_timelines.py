from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, timestamp_at, get_executed_plan, table
from tillhouse.functions.dates import DAY
from tillhouse.operators import timelines
from tillhouse.operators.timelines import count_in_lookback, filter_to_matching_slots
from tillhouse.sources.scratch import materialize

TIME_SCHEMA = "time timestamp"


def test_filters_to_matching_days_even_when_non_contiguous(spark):
    history = [
        (timestamp_at(days=day, microseconds=offset),)
        for day in range(120)
        for offset in (-1, 0)
    ]
    matching_days = [*range(0, 90, 3), 91, 92]
    recent_df = table(
        spark,
        [(None,), *((timestamp_at(days=day, hours=5),) for day in matching_days)],
        TIME_SCHEMA,
    )

    filtered_df = filter_to_matching_slots(
        materialize(table(spark, [*history, (None,)], TIME_SCHEMA)), recent_df, "time"
    )
    assert_same_rows(
        filtered_df,
        [
            (None,),
            *(
                row
                for row in history
                if (row[0] - timestamp_at()).days in matching_days
            ),
        ],
    )
    assert "GreaterThanOrEqual(time" in get_executed_plan(
        filter_to_matching_slots(filtered_df, recent_df.limit(2), "time")
    )
    assert (
        filter_to_matching_slots(filtered_df, recent_df.limit(0), "time").count() == 0
    )


def count_in_past_day(spark, events):
    events_df = table(spark, events, "key string, time timestamp, kind string")
    conditions = {kind: F.col("kind") == kind for kind in ("view", "buy")}
    return count_in_lookback(
        events_df, "key", "time", DAY, conditions["view"], conditions
    )


@pytest.mark.parametrize("busy", ["a", None])
def test_lookback_counts_match_brute_force_for_hot_regular_and_null_keys(spark, busy):
    times = [
        timestamp_at(days=day, microseconds=offset)
        for day in (0, 1)
        for offset in (-1, 0, 1)
    ]
    events = [
        (key, time, kind)
        for key in ("a", "", None)
        for time in (
            *times,
            timestamp_at(days=-30_000),
            timestamp_at(days=-29_999),
            None,
        )
        for kind in ("view", "view", "buy", None)
    ]
    events += [
        (busy, timestamp_at(minutes=30 * n), "view" if n % 3 else "buy")
        for n in range(300)
    ]

    def count_prior_events(key, time, kind):
        timestamps = (
            ts for k, ts, event_kind in events if ts and (k, event_kind) == (key, kind)
        )
        return sum(time - DAY <= ts < time for ts in timestamps)

    anchors = {(key, time) for key, time, kind in events if time and kind == "view"}
    expected = [
        (
            *anchor,
            count_prior_events(*anchor, "view"),
            count_prior_events(*anchor, "buy"),
        )
        for anchor in anchors
    ]
    assert_same_rows(count_in_past_day(spark, events), expected)


def test_lookback_counts_handle_empty_input(spark):
    assert_same_rows(count_in_past_day(spark, []), [])


def test_only_hot_keys_are_range_partitioned(spark):
    events = [
        (key, timestamp_at(hours=n), "view")
        for n in range(50)
        for key in ("busy", f"quiet {n}")
    ]
    with patch.object(
        timelines, "running_totals", wraps=timelines.running_totals
    ) as running_totals_spy:
        assert count_in_past_day(spark, events).count() == 100
    assert_same_rows(
        running_totals_spy.call_args.args[0].select("key").distinct(), [("busy",)]
    )
