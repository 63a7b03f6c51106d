from collections import Counter
from datetime import date
from pathlib import Path

from tests.plans.test_catalog import make_csv_record, write_exports
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_event_message,
    append_stream_file,
    table,
)
from tillhouse.schemas import EVENTS_SCHEMA
from tillhouse.sources.tables import read_table, stream_table
from tillhouse.streaming import (
    bursts,
    carts,
    revenue,
    sessions,
    traffic,
    trending,
)


def run_and_replay(start_query, checkpoint):
    """Run the query, then delete its last commit and rerun it to simulate crash recovery."""
    start_query().awaitTermination()
    last_batch_id = max(
        int(path.name) for path in Path(checkpoint, "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        Path(checkpoint, "commits", name).unlink(missing_ok=True)
    start_query().awaitTermination()


def test_traffic_counts_user_once_per_hour_across_restarts(
    spark, broker, output, checkpoint
):
    for batch in (
        [
            ("a", timestamp_at(), timestamp_at()),
            (
                "ahead",
                timestamp_at(hours=2, minutes=59),
                timestamp_at(hours=1, minutes=59),
            ),
        ],
        [
            ("a", timestamp_at(minutes=59), timestamp_at(hours=1, minutes=59)),
            ("slow", timestamp_at(), timestamp_at(hours=2)),
        ],
    ):
        append_stream_file(
            broker.folder,
            [
                make_event_message(0, user, "view", "p", *times)
                for user, *times in batch
            ],
        )
        traffic.count_traffic(broker, output, checkpoint).awaitTermination()
    counts_df = traffic.read_traffic(spark, output)
    assert_same_rows(
        counts_df,
        [(timestamp_at(), "view", 2, 1), (timestamp_at(hours=2), "view", 1, 1)],
    )
    assert traffic.untimely_messages(spark, output) == 1


def test_revenue_deduplicates_replayed_and_resent_purchases(
    spark, broker, output, checkpoint, tmp_path
):
    exports = write_exports(
        tmp_path, make_csv_record("A", "2.5"), make_csv_record("A", "0")
    )
    for purchases in (
        [("a", "A"), ("b", "A")],
        [("a", "A"), ("c", "A"), ("c", "other")],
    ):
        append_stream_file(
            broker.folder,
            [
                make_event_message(0, user, "purchase", product, timestamp_at())
                for user, product in purchases
            ],
        )
        run_and_replay(
            lambda: revenue.run_lakehouse(broker, *exports, output, checkpoint),
            checkpoint,
        )

    day = date(2024, 3, 1)
    revenue_df = revenue.read_revenue(spark, output)
    assert_same_rows(revenue_df, [(day, "Lamps", 3, 7.5), (day, "(unknown)", 1, 0.0)])
    assert read_table(spark, f"{output}/silver/events").count() == 5


def test_unranked_product_can_enter_top_n_in_later_batch(
    spark, inbox, output, checkpoint
):
    def start_query():
        return trending.track_trending(
            stream_table(spark, inbox, EVENTS_SCHEMA), output, checkpoint, 2
        )

    for products in ("aaaabbbcc", "cc"):
        append_stream_file(
            inbox,
            [("u", "view", product, timestamp_at(), None) for product in products],
            EVENTS_SCHEMA,
        )
        run_and_replay(start_query, checkpoint)
    windows = [timestamp_at(hours=-hours) for hours in (0, 6, 12, 18)]
    expected = [
        (window, *ranked_row)
        for window in windows
        for ranked_row in [(1, "a", 4), (2, "c", 4)]
    ]
    assert_same_rows(trending.read_trending(spark, output), expected)


def test_windows_starting_on_same_day_share_state_row(spark, inbox, output, checkpoint):
    append_stream_file(
        inbox,
        [("u", "view", "p", timestamp_at(hours=hour), None) for hour in range(24)],
        EVENTS_SCHEMA,
    )
    query = trending.track_trending(
        stream_table(spark, inbox, EVENTS_SCHEMA), output, checkpoint
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 2
    expected = [
        (timestamp_at(hours=hours), 1, "p", 24 - abs(hours))
        for hours in range(-18, 24, 6)
    ]
    assert_same_rows(trending.read_trending(spark, output), expected)


def test_sliding_windows_count_duplicate_late_and_edge_case_views(
    spark, inbox, output, checkpoint
):
    # Daylight saving time starts on the second day, and the third is before the Unix epoch.
    boundaries = [(day, hour) for day in (0, 9, -30_000) for hour in (0, 6, 18)]
    invalid_events = [
        ("u", "view", None, timestamp_at(), None),
        ("u", "view", "p", None, None),
    ]
    invalid_events += [
        ("u", None, "p", timestamp_at(), None),
        ("u", "View", "p", timestamp_at(), None),
    ]
    view_counts = Counter()
    for offsets in ([], [0, 0], [-1, 0]):
        events = []
        for (day, hour), offset in (
            (boundary, offset) for boundary in boundaries for offset in offsets
        ):
            events.append(
                (
                    None,
                    "view",
                    "",
                    timestamp_at(days=day, hours=hour, microseconds=offset),
                    None,
                )
            )
            view_counts.update(
                timestamp_at(days=day, hours=hour + 6 * (offset - lag))
                for lag in range(4)
            )
        append_stream_file(inbox, events + invalid_events, EVENTS_SCHEMA)
        stream_df = stream_table(spark, inbox, EVENTS_SCHEMA)
        trending.track_trending(stream_df, output, checkpoint).awaitTermination()
        expected = [(window, 1, "", count) for window, count in view_counts.items()]
        assert_same_rows(trending.read_trending(spark, output), expected)


def test_burst_counts_accumulate_across_batches(spark, inbox, output, checkpoint):
    def start_query():
        return bursts.detect_bursts(
            stream_table(spark, inbox, EVENTS_SCHEMA), output, checkpoint, 3
        )

    for users, expected_alerts in [
        ("ab", []),
        ("a", [("ip", timestamp_at(), 3, 2, 0)]),
    ]:
        append_stream_file(
            inbox,
            [(user, "search", None, timestamp_at(seconds=59), "ip") for user in users],
            EVENTS_SCHEMA,
        )
        run_and_replay(start_query, checkpoint)
        assert_same_rows(bursts.read_bursts(spark, output), expected_alerts)


def test_late_add_to_cart_does_not_reopen_closed_cart_entry(
    spark, inbox, output, checkpoint
):
    def start_query():
        return carts.track_carts(
            stream_table(spark, inbox, EVENTS_SCHEMA), output, checkpoint
        )

    for event_type, hour, expected in [
        ("add_to_cart", 1, [("u", "p", timestamp_at(hours=1))]),
        ("purchase", 3, []),
        ("add_to_cart", 3, []),
    ]:
        append_stream_file(
            inbox,
            [("u", event_type, "p", timestamp_at(hours=hour), None)],
            EVENTS_SCHEMA,
        )
        run_and_replay(start_query, checkpoint)
        assert_same_rows(carts.read_carts(spark, output), expected)


def test_late_event_merges_two_open_sessions(spark, broker, output, checkpoint):
    def process_events(*events):
        append_stream_file(
            broker.folder,
            [make_event_message(0, user, None, "p", *times) for user, *times in events],
        )
        sessions.track_sessions(broker, output, checkpoint).awaitTermination()
        return sessions.read_sessions(spark, output, checkpoint)

    assert (
        process_events(("u", timestamp_at()), ("u", timestamp_at(hours=1))).count() == 2
    )
    merged_session = ("u", timestamp_at(), timestamp_at(hours=1), 3, 0)
    open_session = ("v", timestamp_at(days=1), timestamp_at(days=1), 1, 0)
    sessions_df = process_events(
        ("u", timestamp_at(minutes=30), timestamp_at(minutes=90)),
        ("v", timestamp_at(days=1)),
    )
    assert_same_rows(sessions_df, [merged_session, open_session])
    assert_same_rows(read_table(spark, output), [merged_session])


def test_matches_cart_additions_to_purchases_across_restart(
    spark, broker, output, checkpoint
):
    for batch in (
        [
            ("waits", "add_to_cart", timestamp_at()),
            ("lapses", "add_to_cart", timestamp_at()),
            ("early", "purchase", timestamp_at()),
        ],
        [
            ("waits", "purchase", timestamp_at(hours=1)),
            ("early", "add_to_cart", timestamp_at()),
            ("last", "add_to_cart", timestamp_at(days=1)),
            ("other", "purchase", timestamp_at(days=1)),
        ],
    ):
        append_stream_file(
            broker.folder,
            [
                make_event_message(0, user, event_type, "p", time)
                for user, event_type, time in batch
            ],
        )
        carts.match_conversions(broker, output, checkpoint).awaitTermination()

    finalized_rows = [
        ("waits", "p", timestamp_at(), timestamp_at(hours=1)),
        ("early", "p", timestamp_at(), timestamp_at()),
        ("lapses", "p", timestamp_at(), None),
    ]
    assert_same_rows(read_table(spark, output), finalized_rows)
    conversions_df = carts.read_conversions(spark, output, checkpoint)
    assert_same_rows(
        conversions_df, [*finalized_rows, ("last", "p", timestamp_at(days=1), None)]
    )
