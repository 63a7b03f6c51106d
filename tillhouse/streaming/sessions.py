"""Streaming sessionization of user events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import HOUR, to_interval_string, to_micros
from tillhouse.plans.behaviour.sessions import SESSION_GAP
from tillhouse.plans.events.decoding import decode_events, is_timely
from tillhouse.schemas import EVENT_TOPIC, PURCHASE
from tillhouse.sources.broker import Broker
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import open_table, read_table
from tillhouse.streaming.lateness import (
    for_each_batch_capturing_late,
    late_table,
    watermark_delay,
)
from tillhouse.streaming.running import replay_topics
from tillhouse.streaming.state import read_state_store

_SESSIONS_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp,"
    " events bigint, purchases bigint"
)

# Merge locally to limit skew: a hot key such as a crawler shuffles sessions instead of raw events.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def track_sessions(
    broker: Broker,
    output: str,
    checkpoint: str,
    tolerance: timedelta = HOUR,
    partition_lag: timedelta = HOUR,
    table_format: str = "parquet",
    follow: bool = False,
) -> StreamingQuery:
    """Append each session to ``output`` once no on-time event can update it.

    Messages lagging by more than ``partition_lag`` are kept for ``read_late_messages``.
    """
    messages = broker.subscribe(EVENT_TOPIC)
    is_eligible = F.col("user_id").isNotNull() & is_timely(tolerance)
    sessions = (
        decode_events(messages, keep=["msg_timestamp"])
        .filter(is_eligible)
        .withWatermark("timestamp", watermark_delay(tolerance, partition_lag))
        .groupBy(
            "user_id", F.session_window("timestamp", to_interval_string(SESSION_GAP))
        )
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count("*").alias("events"),
            F.sum(F.col("event_type").eqNullSafe(PURCHASE).cast("bigint")).alias(
                "purchases"
            ),
        )
        .drop("session_window")
    )
    append_batch = open_table(
        broker.spark, output, _SESSIONS_SCHEMA, table_format
    ).append
    expiry_time = F.when(
        is_eligible,
        F.timestamp_micros(F.unix_micros("timestamp") + to_micros(SESSION_GAP)),
    )
    late_sink = late_table(broker.spark, output, table_format)
    return for_each_batch_capturing_late(
        sessions,
        append_batch,
        messages,
        expiry_time,
        tolerance,
        late_sink,
        checkpoint,
        follow,
        _LOCAL_SESSION_MERGE_CONF,
        "append",
    )


def read_sessions(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Return a stopped job's closed sessions from its table and open ones from its state store."""
    closed_sessions = read_table(spark, output, _SESSIONS_SCHEMA)
    state_df = read_state_store(spark, checkpoint)
    if state_df is None:
        return closed_sessions
    # State store columns are named after the aggregate functions.
    return closed_sessions.union(
        state_df.select("user_id", "min", "max", "count", "sum")
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all retained event messages and return the sessions, including open ones."""
    output = create_scratch_folder(spark, "sessions")
    return read_sessions(
        spark, output, replay_topics(spark, data_dir, track_sessions, output)
    )
