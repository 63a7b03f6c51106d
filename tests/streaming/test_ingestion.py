"""Ingestion tests using synthetic messages, some of them deliberately malformed."""

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    crash_in,
    make_event_message,
    append_stream_file,
    make_message,
)
from tillhouse.plans.events.compaction import compact_events
from tillhouse.schemas import BRONZE_SCHEMA, EVENT_PAYLOAD_SCHEMA, NOTIFICATION_TOPIC
from tillhouse.sources.batch_table import BatchTable
from tillhouse.sources.tables import read_table
from tillhouse.streaming.accounts import consume_notices
from tillhouse.streaming.ingestion import archive_messages, ingest_events
from tillhouse.streaming.screening import deduplicate_events, quarantine_events


def view(offset, user, time=timestamp_at(), **envelope):
    return make_event_message(offset, user, "view", "p", time, **envelope)


def read_user_ids(spark, path):
    return read_table(spark, path, EVENT_PAYLOAD_SCHEMA).select("user_id")


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_ingestion_is_exactly_once_across_restarts(
    spark, broker, output, checkpoint, table_format
):
    def ingest():
        ingest_events(
            broker, output, checkpoint, table_format=table_format
        ).awaitTermination()
        return read_user_ids(spark, output)

    append_stream_file(
        broker.folder,
        [view(0, "a"), make_message(1, "junk"), make_message(0, "{}", topic="other")],
    )
    assert_same_rows(ingest(), zip(["a", None]))
    assert_same_rows(ingest(), zip(["a", None]))
    append_stream_file(
        broker.folder, [view(2, "a"), view(3, "late", timestamp_at(days=-400))]
    )
    assert_same_rows(ingest(), zip(["a", None, "a", "late"]))


def test_running_query_keeps_appending_after_compaction(
    spark, broker, output, checkpoint
):
    append_stream_file(broker.folder, [view(0, "a")])
    query = ingest_events(broker, output, checkpoint, follow=True)
    try:
        query.processAllAvailable()
        compact_events(spark, output)
        broker.publish(spark.sql("""SELECT '{"user_id": "b"}'"""), "user_events")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(read_user_ids(spark, output), zip("ab"))


def test_from_latest_skips_backlog_only_on_first_start(
    spark, broker, output, checkpoint
):
    for messages in (
        [view(4, "backlog"), view(9, "backlog")],
        [view(10, "a"), view(0, "b", partition=1)],
        [view(11, "c")],
    ):
        append_stream_file(broker.folder, messages)
        ingest_events(broker, output, checkpoint, from_latest=True).awaitTermination()
    assert_same_rows(read_user_ids(spark, output), zip("abc"))


def test_archive_stores_raw_bytes_partitioned_by_topic_and_date(
    spark, broker, output, checkpoint
):
    messages = [
        make_message(0, b"\xff\x00"),
        make_message(0, None, timestamp_at(microseconds=-1), topic="007"),
    ]
    append_stream_file(broker.folder, messages)
    archive_messages(broker, output, checkpoint).awaitTermination()
    bronze_df = read_table(spark, output, BRONZE_SCHEMA)
    assert_same_rows(bronze_df, [(*row, row[3].date()) for row in messages])
    assert any(
        "topic=007/ingest_date=2024-02-29" in path for path in bronze_df.inputFiles()
    )


def test_quarantine_recovers_from_crash_between_table_writes(
    spark, broker, output, checkpoint, tmp_path
):
    quarantine_path = str(tmp_path / "quarantine")
    append_stream_file(
        broker.folder, [view(0, "a"), make_message(1, "junk"), view(2, "")]
    )
    with crash_in(BatchTable, "append", after_calls=1):
        quarantine_events(
            broker, output, quarantine_path, checkpoint
        ).awaitTermination()
    quarantine_events(broker, output, quarantine_path, checkpoint).awaitTermination()

    assert_same_rows(read_user_ids(spark, output), zip("a"))
    rejected_df = read_table(spark, quarantine_path).select("msg_value", "reason")
    assert_same_rows(
        rejected_df, [(b"junk", "not_object"), (view(2, "")[-1], "no_user")]
    )


def test_deduplication_state_is_recovered_after_crash(
    spark, broker, output, checkpoint, tmp_path
):
    untimely_path = str(tmp_path / "untimely")
    # The second event's clock is a full day ahead, which advances the watermark as far as allowed.
    append_stream_file(
        broker.folder,
        [view(0, "a"), view(1, "b", timestamp_at(days=2), sent=timestamp_at(days=1))],
    )
    with crash_in(BatchTable, "append", after_calls=1):
        deduplicate_events(broker, output, untimely_path, checkpoint).awaitTermination()
    at_max_delay = timestamp_at(days=1)
    over_max_delay = timestamp_at(days=1, microseconds=1)
    append_stream_file(
        broker.folder,
        [view(2, "a", sent=at_max_delay), view(3, "c", sent=at_max_delay)],
    )
    append_stream_file(broker.folder, [view(4, "d", sent=over_max_delay)])
    deduplicate_events(broker, output, untimely_path, checkpoint).awaitTermination()

    assert_same_rows(read_user_ids(spark, output), zip("abc"))
    assert_same_rows(read_table(spark, untimely_path).select("msg_offset"), [(4,)])


def test_undecodable_notifications_are_logged_and_retained(
    spark, broker, output, checkpoint, caplog
):
    append_stream_file(
        broker.folder,
        [
            make_message(offset, payload, topic=NOTIFICATION_TOPIC)
            for offset, payload in enumerate(["é", b"\xff", None])
        ],
    )
    consume_notices(broker, output, checkpoint).awaitTermination()
    assert_same_rows(
        read_table(spark, output), [(0, 0, "é"), (0, 1, None), (0, 2, None)]
    )
    assert "2 unreadable" in caplog.text
