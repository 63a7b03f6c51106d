"""When a partition lags by days, each event sent on time is either in the output or recorded as late."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import timestamp_at, make_event_message, append_stream_file, settings
from tillhouse.sources.tables import read_table
from tillhouse.streaming import carts, screening, sessions, traffic
from tillhouse.streaming.lateness import read_late_messages


def deduplicated(broker, output, checkpoint, **options):
    query = screening.deduplicate_events(
        broker, output, f"{output}-untimely", checkpoint, **options
    )
    query.awaitTermination()
    return read_table(broker.spark, output).count()


def counted(broker, output, checkpoint):
    traffic.count_traffic(broker, output, checkpoint).awaitTermination()
    return traffic.read_traffic(broker.spark, output).agg(F.sum("events")).first()[0]


def in_sessions(broker, output, checkpoint):
    sessions.track_sessions(broker, output, checkpoint).awaitTermination()
    return (
        sessions.read_sessions(broker.spark, output, checkpoint)
        .agg(F.sum("events"))
        .first()[0]
    )


def matched(broker, output, checkpoint):
    carts.match_conversions(broker, output, checkpoint).awaitTermination()
    conversions_df = carts.read_conversions(broker.spark, output, checkpoint)
    return sum(
        conversions_df.agg(F.count("cart_time"), F.count("purchase_time")).first()
    )


def run_with_a_lagging_partition(job, broker, output, checkpoint, **options):
    """Run the job with one lagging partition and return the sent, processed and late message counts."""
    event_types = ("add_to_cart", "purchase")
    leading_messages = [
        make_event_message(0, user, event_type, "p", timestamp_at(days=3))
        for user in "ab"
        for event_type in event_types
    ]
    # These timestamps cover each job's exact watermark and one microsecond on either side of it.
    event_times = [
        timestamp_at(minutes=30 * step, microseconds=micros)
        for step in range(144)
        for micros in (-1, 0, 1)
    ]
    lagging_messages = [
        make_event_message(n, f"user {n}", "add_to_cart", "p", event_time, partition=1)
        for n, event_time in enumerate(event_times)
    ]
    with settings(broker.spark, {"spark.sql.shuffle.partitions": "1"}):
        for messages in (leading_messages[:2], leading_messages[2:], lagging_messages):
            append_stream_file(broker.folder, messages)
            processed_count = job(broker, output, checkpoint, **options)
    return (
        len(leading_messages + lagging_messages),
        processed_count,
        read_late_messages(broker.spark, output).count(),
    )


@pytest.mark.parametrize("job", [deduplicated, counted, in_sessions, matched])
def test_every_event_is_accounted_for_exactly_once(job, broker, output, checkpoint):
    sent_count, processed_count, late_count = run_with_a_lagging_partition(
        job, broker, output, checkpoint
    )
    assert (
        processed_count + late_count == sent_count
        and processed_count > 2
        and late_count > 0
    )


def test_larger_partition_lag_tolerance_accepts_all_events(broker, output, checkpoint):
    sent_count, processed_count, late_count = run_with_a_lagging_partition(
        deduplicated, broker, output, checkpoint, partition_lag=timedelta(days=3)
    )
    assert (processed_count, late_count) == (sent_count, 0)
