"""Streaming hourly counts of events and distinct users."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import HOUR, time_bucket_start
from tillhouse.operators.joins import filter_not_null
from tillhouse.plans.events.decoding import decode_events, is_timely
from tillhouse.schemas import EVENT_TOPIC
from tillhouse.sources.broker import Broker
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.streaming.lateness import (
    for_each_batch_capturing_late,
    late_table,
    watermark_delay,
)
from tillhouse.streaming.running import replay_topics
from tillhouse.streaming.state import count_occurrences

logger = logging.getLogger(__name__)

_KEYS = ["window_start", "event_type"]
_COUNTS_SCHEMA = (
    "window_start timestamp, event_type string, events bigint, users bigint"
)


def count_traffic(
    broker: Broker,
    output: str,
    checkpoint: str,
    tolerance: timedelta = HOUR,
    partition_lag: timedelta = HOUR,
    table_format: str = "parquet",
    follow: bool = False,
) -> StreamingQuery:
    """Maintain exact counts of events and distinct users per UTC hour and event type.

    Messages whose event time is missing, or differs from arrival time by more than ``tolerance``,
    are counted separately, under their arrival hour and a null event type. Messages lagging by
    more than ``partition_lag`` are kept for ``read_late_messages``.
    """
    counts_table = _traffic_table(broker.spark, output, table_format)
    messages = broker.subscribe(EVENT_TOPIC)
    events = decode_events(messages, keep=["msg_timestamp"])
    is_on_time = is_timely(tolerance)
    user_id = F.col("user_id")
    total_key = F.lit(None).cast("string")
    effective_time = F.when(is_on_time, F.col("timestamp")).otherwise(
        F.col("msg_timestamp")
    )
    # Count each message toward the hourly total (null user_id) and separately toward its user. This
    # partitions state by user, whereas collecting a set of users would put a busy hour in one row.
    user_keys = F.when(
        is_on_time & user_id.isNotNull(), F.array(total_key, user_id)
    ).otherwise(F.array(total_key))
    is_counted = ~is_on_time | F.col("event_type").isNotNull()
    keyed_events = (
        events.filter(is_counted)
        .select(
            time_bucket_start(effective_time, HOUR).alias("window_start"),
            F.when(is_on_time, F.col("event_type")).alias("event_type"),
            F.explode(user_keys).alias("user_id"),
        )
        .withWatermark("window_start", watermark_delay(tolerance, partition_lag + HOUR))
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        hourly_counts = batch_df.groupBy(*_KEYS).agg(
            F.max(F.when(user_id.isNull(), F.col("copies"))).alias("events"),
            F.count_if(user_id.isNotNull() & F.col("is_new")).alias("users"),
        )
        counts_table.upsert(counts_table.plus_stored(hourly_counts, "users"), batch_id)

    expiry_time = F.when(is_counted, time_bucket_start(effective_time, HOUR))
    late_sink = late_table(broker.spark, output, table_format)
    return for_each_batch_capturing_late(
        count_occurrences(keyed_events),
        upsert_counts,
        messages,
        expiry_time,
        tolerance,
        late_sink,
        checkpoint,
        follow,
    )


def read_traffic(spark: SparkSession, output: str) -> DataFrame:
    """Return the current hourly counts for on-time events."""
    return filter_not_null(_traffic_table(spark, output).read(), "event_type")


def untimely_messages(spark: SparkSession, output: str) -> int:
    """Return the number of messages excluded for a missing or out-of-tolerance event time."""
    excluded_counts = (
        _traffic_table(spark, output).read().filter(F.col("event_type").isNull())
    )
    return excluded_counts.agg(F.sum("events")).first()[0] or 0


def _traffic_table(
    spark: SparkSession, output: str, table_format: str | None = None
) -> KeyedTable:
    return KeyedTable(spark, output, _COUNTS_SCHEMA, _KEYS, table_format)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all retained event messages and return the hourly counts."""
    output = create_scratch_folder(spark, "traffic")
    replay_topics(spark, data_dir, count_traffic, output)
    logger.info("%d messages were untimely", untimely_messages(spark, output))
    return read_traffic(spark, output)
