"""Maintenance of a live silver table: backfilling skipped messages and compacting files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import is_before, utc_date
from tillhouse.operators.joins import skew_join
from tillhouse.plans.events.compaction import compact_events
from tillhouse.plans.events.silver import backfill_events
from tillhouse.plans.periods import INGESTION_START, MAINTENANCE_STOP
from tillhouse.schemas import EVENT_TOPIC, EVENTS_SCHEMA, MESSAGES_SCHEMA
from tillhouse.sources.broker import Broker, FolderBroker, filter_by_topic
from tillhouse.sources.replay import replay_batches
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import (
    load_for_parsing,
    load_table,
    overwrite_table,
    read_table,
)
from tillhouse.streaming.ingestion import ingest_events, open_event_stream
from tillhouse.streaming.running import append_stream


def maintain_silver(
    broker: Broker,
    backlog: DataFrame,
    silver: str,
    checkpoint: str,
    table_format: str = "parquet",
    follow: bool = False,
) -> StreamingQuery:
    """Ingest pending messages, backfill the skipped ``backlog``, compact, and resume ingestion.

    ``checkpoint`` belongs to an ingestion job that started from the latest offsets. Every step is
    idempotent, so an interrupted job can safely be rerun.
    """
    ingest_events(broker, silver, checkpoint, True, table_format).awaitTermination()
    backfill_events(backlog, silver, table_format)
    compact_events(broker.spark, silver, table_format=table_format)
    return ingest_events(broker, silver, checkpoint, True, table_format, follow)


def silver_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a downstream stream reads from silver after ingestion, backfill and compaction."""
    work_dir = create_scratch_folder(spark, "lifecycle")
    broker = FolderBroker(spark, f"{work_dir}/topics")
    silver = f"{work_dir}/silver"
    checkpoint = f"{work_dir}/in"
    overwrite_table(load_table(spark, data_dir, "user_events"), silver)

    def max_offset_before(cutoff: datetime) -> Column:
        return F.max(F.when(is_before("msg_timestamp", cutoff), F.col("msg_offset")))

    messages = filter_by_topic(
        load_for_parsing(spark, data_dir, "topic_messages"), EVENT_TOPIC
    )
    offset_bounds = messages.groupBy("msg_partition").agg(
        max_offset_before(INGESTION_START).alias("at_start"),
        max_offset_before(MAINTENANCE_STOP).alias("at_stop"),
    )
    offset = F.col("msg_offset")
    batch_index = (
        F.when(offset <= F.col("at_start"), 0)
        .when(offset <= F.col("at_stop"), 1)
        .otherwise(2)
    )
    batches = replay_batches(
        skew_join(messages, offset_bounds, ["msg_partition"]),
        broker.folder,
        batch_index,
        3,
    )

    backlog = read_table(spark, next(batches), MESSAGES_SCHEMA)
    ingest_events(broker, silver, checkpoint, from_latest=True).awaitTermination()
    next(batches)
    maintain_silver(broker, backlog, silver, checkpoint).awaitTermination()
    next(batches)
    ingest_events(broker, silver, checkpoint, from_latest=True).awaitTermination()

    downstream_path = create_scratch_folder(spark, "downstream")
    append_stream(
        open_event_stream(spark, silver), downstream_path, f"{work_dir}/out"
    ).awaitTermination()
    return read_table(spark, downstream_path, EVENTS_SCHEMA).withColumn(
        "event_date", utc_date("event_time")
    )
