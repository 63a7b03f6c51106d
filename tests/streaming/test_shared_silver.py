"""Tests for a silver table shared by ingestion, backfill, compaction and downstream streams."""

import re

from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_event_message,
    get_executed_plan,
    append_stream_file,
    table,
)
from tillhouse.plans.events.compaction import compact_events
from tillhouse.plans.events.event_table import read_events
from tillhouse.plans.events.silver import backfill_events, clean_events
from tillhouse.schemas import EVENTS_SCHEMA, MESSAGES_SCHEMA
from tillhouse.sources.tables import read_table
from tillhouse.streaming.ingestion import ingest_events, open_event_stream
from tillhouse.streaming.running import append_stream
from tillhouse.streaming.screening import quarantine_events


def make_view_messages(**day_by_user):
    return [
        make_event_message(0, user, "view", "p", timestamp_at(days=day))
        for user, day in day_by_user.items()
    ]


def read_downstream_users(spark, silver_path, base_dir):
    stream_df = open_event_stream(spark, silver_path)
    append_stream(
        stream_df, str(base_dir / "seen"), str(base_dir / "seen-progress")
    ).awaitTermination()
    return read_table(spark, str(base_dir / "seen")).select("user_id")


def test_no_data_loss_or_duplicates_across_table_lifecycle(
    spark, broker, output, checkpoint, tmp_path
):
    def ingest(messages):
        append_stream_file(broker.folder, messages)
        ingest_events(broker, output, checkpoint).awaitTermination()

    ingest(make_view_messages(a=0, b=1))
    assert_same_rows(read_downstream_users(spark, output, tmp_path), zip("ab"))
    backfill_events(table(spark, make_view_messages(b=1, c=0), MESSAGES_SCHEMA), output)
    compact_events(spark, output)
    first_day_files = {
        path for path in read_table(spark, output).inputFiles() if "2024-03-01" in path
    }
    ingest(make_view_messages(d=1))
    summary_df = compact_events(spark, output)
    compacted_files = set(read_table(spark, output).inputFiles())
    compact_events(spark, output)

    assert len(first_day_files) == 1 and first_day_files < compacted_files
    assert set(read_table(spark, output).inputFiles()) == compacted_files
    assert_same_rows(summary_df.select("row_count", "file_count"), [(2, 1), (2, 1)])
    ingest(make_view_messages(e=1))
    assert_same_rows(read_table(spark, output).select("user_id"), zip("abcde"))
    assert_same_rows(read_downstream_users(spark, output, tmp_path), zip("abcde"))
    single_day_df = (
        read_events(spark, output).filter("event_date = '2024-03-02'").select("user_id")
    )
    assert_same_rows(single_day_df, zip("bde"))
    assert re.search(
        r"PartitionFilters: \[[^\]]*event_date", get_executed_plan(single_day_df)
    )


def test_cleaned_table_supports_streaming_writes_and_backfill(
    spark, broker, output, checkpoint, tmp_path
):
    history_df = table(spark, [("a", "view", "p", timestamp_at(), None)], EVENTS_SCHEMA)
    clean_events(history_df, output, str(tmp_path / "rejects"), 2024)
    append_stream_file(broker.folder, make_view_messages(b=0))
    quarantine_events(
        broker, output, str(tmp_path / "quarantine"), checkpoint
    ).awaitTermination()
    backfill_events(table(spark, make_view_messages(b=0, c=1), MESSAGES_SCHEMA), output)

    assert_same_rows(read_events(spark, output).select("user_id"), zip("abc"))
    assert_same_rows(compact_events(spark, output).select("file_count"), [(1,), (1,)])
    assert_same_rows(read_downstream_users(spark, output, tmp_path), zip("abc"))
