from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    crash_in,
    make_event_message,
    make_message,
    table,
)
from tillhouse.plans.events import compaction
from tillhouse.plans.events.silver import backfill_events, clean_events
from tillhouse.schemas import EVENT_PAYLOAD_SCHEMA, EVENTS_SCHEMA, MESSAGES_SCHEMA
from tillhouse.sources import files
from tillhouse.sources.batch_table import BatchTable
from tillhouse.sources.tables import overwrite_table, read_table

# Synthetic payloads, many deliberately malformed, with the expected user ID and timestamp.
PAYLOADS = [
    (
        '{"user_id": "u", "timestamp": "2024-03-01T00:00:00.000001Z"}',
        "u",
        timestamp_at(microseconds=1),
    ),
    ('{"user_id": "u", "timestamp": "2024-03-01 00:00:00"}', "u", timestamp_at()),
    ('{"user_id": "u", "timestamp": "2024-03-01T07:00:00+07:00"}', "u", timestamp_at()),
    ('{"user_id": "u", "timestamp": 1709251200}', "u", timestamp_at()),
    ('{"timestamp": 1709251200000, "user_id": "u"}', "u", None),
    ('{"timestamp": 1709251200.5, "user_id": "u"}', "u", None),
    ('{"timestamp": "1709251200", "user_id": "u"}', "u", None),
    ('{"timestamp": "2024-02-30T00:00:00Z", "user_id": "u"}', "u", None),
    ('{"timestamp": "12:30", "user_id": "u"}', "u", None),
    ('{"\\u0074imestamp" : "T12:30:00", "user_id": "u"}', "u", None),
    ('{"timestamp": "2024-03", "user_id": "u"}', "u", None),
    (
        '{"timestamp": "2024-03-01", "inner": {"timestamp": "12:30"}}',
        None,
        timestamp_at(),
    ),
    ('{"user_id": 7, "extra": {"user_id": "inner"}}', "7", None),
    (' {"user_id": [1, true]} ', "[1,true]", None),
    ('{"USER_ID": "u"}', None, None),
    ('[{"user_id": "u"}]', None, None),
    ('{"user_id": "u", "timestamp": "bad", "ip_', None, None),
    ('{"user_id": "u"} and more', None, None),
    (b'{"user_id": "\xff"}', None, None),
    ("", None, None),
    (None, None, None),
]


def test_clean_events_accounts_for_every_row_and_overwrites_output(spark, tmp_path):
    output_path = str(tmp_path / "clean")
    rejects_path = str(tmp_path / "rejects")
    clean_events(
        table(
            spark, [("old", "view", None, timestamp_at(days=9), None)], EVENTS_SCHEMA
        ),
        output_path,
        rejects_path,
        2024,
    )
    events = [
        (" u", "VIEW", "pé ", timestamp_at(), ""),
        ("u", "view ", "Pé", timestamp_at(), None),
        ("  ", "view", "p", timestamp_at(), None),
        ("u", None, "p", timestamp_at(), None),
        ("u", "view", "p", None, None),
        ("u", "view", "p", timestamp_at(days=306), None),
    ]
    cleaned_df = clean_events(
        table(spark, events, EVENTS_SCHEMA), output_path, rejects_path, 2024
    )

    assert_same_rows(
        cleaned_df, [("u", "view", "Pé", timestamp_at(), None, date(2024, 3, 1), 2)]
    )
    assert [
        partition_dir.name
        for partition_dir in (tmp_path / "clean").glob("event_date=*")
    ] == ["event_date=2024-03-01"]
    reasons = read_table(spark, rejects_path).select("reason")
    assert_same_rows(reasons, zip(["no_user", "no_type", "no_time", "outside_period"]))


@pytest.mark.parametrize(
    "schema", [EVENTS_SCHEMA, EVENT_PAYLOAD_SCHEMA], ids=["history", "ingested"]
)
def test_backfill_inserts_only_missing_events(spark, tmp_path, schema):
    def make_event_row(user):
        return (user, "view", None, timestamp_at(), "192.0.2.1")

    existing_rows = [make_event_row("a"), make_event_row("a"), (None,) * 5]
    overwrite_table(table(spark, existing_rows, schema), str(tmp_path))
    messages = [
        make_event_message(n, user, "view", None, timestamp_at())
        for n, user in enumerate("abbc")
    ]
    for replay_batch in (messages[:2], [*messages, make_message(9, "junk")], messages):
        merged_df = backfill_events(
            table(spark, replay_batch, MESSAGES_SCHEMA), str(tmp_path)
        )
    assert_same_rows(
        merged_df, [*existing_rows, make_event_row("b"), make_event_row("c")]
    )


SKEWED_EVENTS = [("a", "view", "p", timestamp_at(), None)] * 25 + [
    ("b", None, None, timestamp_at(days=1), None),
    (None,) * 5,
]


@pytest.fixture
def scattered(spark, tmp_path):
    silver = BatchTable(spark, str(tmp_path), EVENTS_SCHEMA)
    for batch_id in range(2):
        silver.append(
            table(spark, SKEWED_EVENTS, EVENTS_SCHEMA).repartition(6), batch_id
        )
    return silver


def test_compaction_preserves_rows_and_reduces_file_count(spark, scattered):
    capped_summary = compaction.compact_events(spark, scattered.path, rows_per_file=10)
    assert 5 <= capped_summary.filter("row_count = 50").first()["file_count"] < 10
    assert (
        scattered.read()
        .groupBy("_metadata.file_path")
        .count()
        .filter("count > 10")
        .isEmpty()
    )

    scattered.append(table(spark, SKEWED_EVENTS[:1], EVENTS_SCHEMA), 2)
    summary = compaction.compact_events(spark, scattered.path)
    assert_same_rows(scattered.read(), SKEWED_EVENTS * 2 + SKEWED_EVENTS[:1])
    assert_same_rows(
        summary.select("event_date", "row_count", "users", "file_count"),
        [(date(2024, 3, 1), 51, 1, 1), (date(2024, 3, 2), 2, 1, 1), (None, 2, 0, 1)],
    )


def test_first_compaction_converts_plain_table(spark, tmp_path):
    overwrite_table(
        table(spark, SKEWED_EVENTS, EVENTS_SCHEMA).repartition(4), str(tmp_path)
    )
    assert (
        compaction.compact_events(spark, str(tmp_path)).filter("file_count = 1").count()
        == 3
    )
    assert_same_rows(read_table(spark, str(tmp_path)), SKEWED_EVENTS)


def test_interrupted_compaction_keeps_original_files_active(spark, scattered):
    original_files = set(scattered.read().inputFiles())
    with crash_in(files, "reveal"):
        compaction.compact_events(spark, scattered.path)
    assert set(scattered.read().inputFiles()) == original_files


def test_compaction_aborts_on_row_count_mismatch(spark, scattered, monkeypatch):
    original_skew_join = compaction.skew_join
    monkeypatch.setattr(
        compaction, "skew_join", lambda *args, **_: original_skew_join(*args)
    )
    with pytest.raises(RuntimeError, match="changed a row count"):
        compaction.compact_events(spark, scattered.path)
    assert_same_rows(scattered.read(), SKEWED_EVENTS * 2)
