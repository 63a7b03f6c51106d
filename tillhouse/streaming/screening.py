"""Streaming validation and deduplication of events for the silver table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.dates import DAY, HOUR
from tillhouse.plans.events.decoding import (
    as_history,
    decode_events,
    is_timely,
    rejection_reason,
)
from tillhouse.plans.events.event_table import EventTable
from tillhouse.schemas import (
    EVENT_PAYLOAD_SCHEMA,
    EVENT_TOPIC,
    EVENTS_SCHEMA,
    MESSAGES_SCHEMA,
)
from tillhouse.sources.broker import Broker
from tillhouse.sources.scratch import cached, create_scratch_folder
from tillhouse.sources.tables import open_table, read_table
from tillhouse.streaming.lateness import (
    ENVELOPE_COLUMNS,
    DEAD_LETTER_SCHEMA,
    for_each_batch_capturing_late,
    late_table,
    watermark_delay,
)
from tillhouse.streaming.running import for_each_batch, replay_topics
from tillhouse.streaming.state import deduplicate_stream

VALID_EVENTS_SCHEMA = StructType(
    [
        MESSAGES_SCHEMA["msg_partition"],
        MESSAGES_SCHEMA["msg_offset"],
        *EVENT_PAYLOAD_SCHEMA,
    ]
)


def quarantine_events(
    broker: Broker,
    silver: str,
    quarantine: str,
    checkpoint: str,
    table_format: str = "parquet",
    follow: bool = False,
) -> StreamingQuery:
    """Route valid events to ``silver`` and the rest to ``quarantine`` with a rejection reason."""
    silver_table = EventTable(broker.spark, silver, table_format, VALID_EVENTS_SCHEMA)
    dead_letter_table = open_table(
        broker.spark, quarantine, DEAD_LETTER_SCHEMA, table_format
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            silver_table.append(_filter_accepted(batch_df), batch_id)
            dead_letter_table.append(_filter_rejected(batch_df), batch_id)

    events = decode_events(broker.subscribe(EVENT_TOPIC), ENVELOPE_COLUMNS)
    events_with_reason = events.withColumn("reason", rejection_reason())
    return for_each_batch(events_with_reason, route_batch, checkpoint, follow)


def deduplicate_events(
    broker: Broker,
    silver: str,
    untimely: str,
    checkpoint: str,
    tolerance: timedelta = DAY,
    partition_lag: timedelta = HOUR,
    table_format: str = "parquet",
    follow: bool = False,
) -> StreamingQuery:
    """Deduplicate events and append them to ``silver``.

    Messages whose event time is missing, or differs from arrival time by more than ``tolerance``,
    go to ``untimely`` instead. This allows an event's state to be evicted once no on-time duplicate
    can arrive. Messages lagging by more than ``partition_lag`` are kept for ``read_late_messages``.
    """
    silver_table = EventTable(broker.spark, silver, table_format, EVENTS_SCHEMA)
    dead_letter_table = open_table(
        broker.spark, untimely, DEAD_LETTER_SCHEMA, table_format
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver_table.append(_filter_accepted(batch_df), batch_id)
        dead_letter_table.append(_filter_rejected(batch_df), batch_id)

    messages = broker.subscribe(EVENT_TOPIC)
    events = decode_events(messages, ENVELOPE_COLUMNS)
    accepted = as_history(events.filter(is_timely(tolerance)).drop(*ENVELOPE_COLUMNS))
    accepted = accepted.withWatermark(
        "event_time", watermark_delay(tolerance, partition_lag)
    )
    rejected = events.filter(~is_timely(tolerance)).select(
        *ENVELOPE_COLUMNS, F.lit("untimely").alias("reason")
    )
    combined = deduplicate_stream(accepted).unionByName(
        rejected, allowMissingColumns=True
    )
    expiry_time = F.when(is_timely(tolerance), F.col("timestamp"))
    late_sink = late_table(broker.spark, silver, table_format)
    return for_each_batch_capturing_late(
        combined,
        route_batch,
        messages,
        expiry_time,
        tolerance,
        late_sink,
        checkpoint,
        follow,
    )


def _filter_accepted(batch_df: DataFrame) -> DataFrame:
    return batch_df.filter(F.col("reason").isNull())


def _filter_rejected(batch_df: DataFrame) -> DataFrame:
    return batch_df.filter(F.col("reason").isNotNull()).select(
        *DEAD_LETTER_SCHEMA.names
    )


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay retained event messages and return the destination and rejection reason of each."""
    silver = create_scratch_folder(spark, "silver")
    quarantine = create_scratch_folder(spark, "quarantine")
    replay_topics(spark, data_dir, quarantine_events, silver, quarantine)
    accepted = read_table(spark, silver, VALID_EVENTS_SCHEMA).withColumn(
        "destination", F.lit("silver")
    )
    rejected = read_table(spark, quarantine, DEAD_LETTER_SCHEMA)
    combined = accepted.unionByName(
        rejected.withColumn("destination", F.lit("quarantine")),
        allowMissingColumns=True,
    )
    return combined.select("msg_partition", "msg_offset", "destination", "reason")


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay retained messages into a new table and return the deduplicated on-time events."""
    silver = create_scratch_folder(spark, "silver")
    untimely = create_scratch_folder(spark, "untimely")
    replay_topics(spark, data_dir, deduplicate_events, silver, untimely)
    return read_table(spark, silver, EVENTS_SCHEMA)
