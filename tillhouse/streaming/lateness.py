"""Late data handling: messages dropped by the watermark are saved to a dead-letter table.

A broker orders messages only within a partition. If one partition lags the others by more than a
job's ``partition_lag``, even its on-time events fall behind the watermark.
"""

import json
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.dates import (
    HOUR,
    to_interval_string,
    to_micros,
    micros_between,
)
from tillhouse.plans.events.decoding import decode_events
from tillhouse.schemas import MESSAGES_SCHEMA
from tillhouse.sources import files
from tillhouse.sources.scratch import cached
from tillhouse.sources.tables import SharedTable, open_table
from tillhouse.streaming.running import for_each_batch

ENVELOPE_COLUMNS = ["msg_partition", "msg_offset", "msg_timestamp", "msg_value"]
DEAD_LETTER_SCHEMA = StructType(
    [MESSAGES_SCHEMA[name] for name in ENVELOPE_COLUMNS]
).add("reason", "string")


def watermark_delay(tolerance: timedelta, partition_lag: timedelta) -> str:
    """Return a watermark delay covering ``partition_lag`` and client clock skew up to ``tolerance``.

    The tolerance is doubled because one client's clock may run ahead of the broker's and advance the
    watermark while another's runs behind.
    """
    return to_interval_string(2 * tolerance + partition_lag)


def late_table(
    spark: SparkSession, output: str, table_format: str | None = None
) -> SharedTable:
    """Open the dead-letter table of late messages for the job that writes ``output``."""
    return open_table(
        spark, f"{output}/_late/messages", DEAD_LETTER_SCHEMA, table_format
    )


def read_late_messages(spark: SparkSession, output: str) -> DataFrame:
    """Return the raw messages that arrived too late to be included in the table at ``output``."""
    return late_table(spark, output).read()


def for_each_batch_capturing_late(
    results: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    messages: DataFrame,
    expiry: Column,
    tolerance: timedelta,
    dead_letter_table: SharedTable,
    checkpoint: str,
    follow: bool,
    spark_conf: Mapping[str, str] | None = None,
    mode: str = "update",
) -> StreamingQuery:
    """Run ``for_each_batch``, appending messages dropped by the watermark to ``dead_letter_table``.

    ``expiry`` is the watermark at which ``results`` drops a decoded event, or null if the event is
    not used. It must be at most ``tolerance`` plus one hour before the message timestamp, so only
    messages old enough to have expired need to be decoded a second time.
    """
    combined_stream = results.select(F.struct("*").alias("result")).unionByName(
        messages.select(F.struct("*").alias("message")), allowMissingColumns=True
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermark = _read_late_event_watermark(
            results.sparkSession, checkpoint, batch_id
        )
        may_be_late = micros_between(watermark, "message.msg_timestamp") <= to_micros(
            tolerance + HOUR
        )
        with cached(
            batch_df.filter(F.col("result").isNotNull() | may_be_late)
        ) as cached_df:
            batch_handler(
                cached_df.filter(F.col("result").isNotNull()).select("result.*"),
                batch_id,
            )
            events = decode_events(
                cached_df.filter(may_be_late).select("message.*"), ENVELOPE_COLUMNS
            )
            late_messages = events.filter(expiry <= watermark).select(*ENVELOPE_COLUMNS)
            if not late_messages.isEmpty():
                dead_letter_table.append(
                    late_messages.withColumn("reason", F.lit("late")), batch_id
                )

    return for_each_batch(
        combined_stream, route_batch, checkpoint, follow, spark_conf, mode
    )


def _read_late_event_watermark(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> Column:
    """Read the previous batch's watermark from the offset log; Spark uses it to drop late events."""
    if batch_id == 0:
        return F.timestamp_millis(F.lit(0))
    log_entry = files.read_text(spark, f"{checkpoint}/offsets/{batch_id - 1}")
    return F.timestamp_millis(
        F.lit(json.loads(log_entry.splitlines()[1])["batchWatermarkMs"])
    )
