"""Topic ingestion into the data lake: raw messages in bronze, decoded events in silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import is_before, utc_date
from tillhouse.functions.values import null_as_false
from tillhouse.operators.joins import skew_join
from tillhouse.plans.events.decoding import as_history, decode_events
from tillhouse.plans.events.event_table import EventTable
from tillhouse.plans.periods import INGESTION_START
from tillhouse.schemas import BRONZE_SCHEMA, EVENT_PAYLOAD_SCHEMA, EVENT_TOPIC
from tillhouse.sources.broker import Broker, FolderBroker, filter_by_topic, open_broker
from tillhouse.sources.replay import replay_batches
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import (
    load_for_parsing,
    open_table,
    read_table,
    stream_table,
)
from tillhouse.streaming.running import append_stream, for_each_batch, replay_topics


def ingest_events(
    broker: Broker,
    silver: str,
    checkpoint: str,
    from_latest: bool = False,
    table_format: str = "parquet",
    follow: bool = False,
) -> StreamingQuery:
    """Append one row per event message to ``silver``, including malformed and late messages.

    ``from_latest`` skips the topic's existing backlog on the first run. A restart always resumes
    from the checkpoint.
    """
    if from_latest:
        messages = broker.subscribe_from_latest(EVENT_TOPIC, checkpoint)
    else:
        messages = broker.subscribe(EVENT_TOPIC)
    table = EventTable(broker.spark, silver, table_format)
    return for_each_batch(decode_events(messages), table.append, checkpoint, follow)


def archive_messages(
    broker: Broker,
    bronze: str,
    checkpoint: str,
    table_format: str = "parquet",
    follow: bool = False,
) -> StreamingQuery:
    """Archive messages from all topics byte for byte, partitioned by topic and UTC date."""
    messages = broker.subscribe().withColumn("ingest_date", utc_date("msg_timestamp"))
    partition_cols = ["topic", "ingest_date"]
    return append_stream(
        messages, bronze, checkpoint, follow, table_format, partition_cols
    )


def open_event_stream(
    spark: SparkSession, location: str, table_format: str | None = None
) -> DataFrame:
    """Stream events from Kafka, or from a silver table regardless of which jobs write or compact it."""
    broker = open_broker(spark, location)
    if not isinstance(broker, FolderBroker):
        return as_history(decode_events(broker.subscribe(EVENT_TOPIC)))
    schema = open_table(spark, location, None, table_format).read().schema
    return as_history(stream_table(spark, location, schema, table_format=table_format))


def event_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all retained event messages into a new silver table and return its rows."""
    silver = create_scratch_folder(spark, "silver")
    replay_topics(spark, data_dir, ingest_events, silver)
    return read_table(spark, silver, EVENT_PAYLOAD_SCHEMA)


def event_ingestion_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest from the latest offsets as of ``INGESTION_START`` and return the silver table."""
    messages = filter_by_topic(
        load_for_parsing(spark, data_dir, "topic_messages"), EVENT_TOPIC
    )
    offset = F.col("msg_offset")
    backlog_end = F.max(F.when(is_before("msg_timestamp", INGESTION_START), offset))
    midpoint = F.coalesce(backlog_end, F.min(offset)) / 2 + F.max(offset) / 2
    offset_bounds = messages.groupBy("msg_partition").agg(
        backlog_end.alias("backlog_end"), midpoint.alias("halfway")
    )
    # Batch 0 is the backlog before the first run. Batches 1 and 2 arrive while the job is stopped.
    batch_index = F.when(null_as_false(offset <= F.col("backlog_end")), 0).otherwise(
        F.when(offset <= F.col("halfway"), 1).otherwise(2)
    )

    work_dir = create_scratch_folder(spark, "stream")
    silver = create_scratch_folder(spark, "silver")
    broker = FolderBroker(spark, f"{work_dir}/topics")
    messages_with_bounds = skew_join(messages, offset_bounds, ["msg_partition"])
    for _ in replay_batches(messages_with_bounds, broker.folder, batch_index, 3):
        ingest_events(
            broker, silver, f"{work_dir}/checkpoint", from_latest=True
        ).awaitTermination()
    return read_table(spark, silver, EVENT_PAYLOAD_SCHEMA)


def bronze_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all retained messages to a new table and read back their metadata, sizes and hashes."""
    bronze = create_scratch_folder(spark, "bronze")
    replay_topics(spark, data_dir, archive_messages, bronze, topic=None)
    return read_table(spark, bronze, BRONZE_SCHEMA).select(
        "topic",
        "msg_partition",
        "msg_offset",
        "msg_timestamp",
        "ingest_date",
        F.octet_length("msg_key").alias("key_bytes"),
        F.octet_length("msg_value").alias("value_bytes"),
        F.sha2("msg_value", 256).alias("value_sha256"),
    )
