"""Message brokers backed by Kafka or by Parquet files with the same envelope schema."""

from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.ordering import position_in_task
from tillhouse.schemas import MESSAGES_SCHEMA
from tillhouse.session import get_settings_by_prefix
from tillhouse.sources import files
from tillhouse.sources.batch_table import BatchTable
from tillhouse.sources.tables import BYTES_PER_BATCH, stream_table

_KAFKA_SCHEME = "kafka://"
_PUBLISHED_PREFIX = "published-"
_OFFSETS_PER_PUBLICATION = 1 << 40

# Maps Spark's Kafka connector columns to the data lake's envelope columns.
_KAFKA_COLUMNS = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
    "timestampType": "msg_timestamp_type",
    "key": "msg_key",
    "value": "msg_value",
}


class Broker(Protocol):
    """Interface for publishing and consuming messages that follow ``MESSAGES_SCHEMA``."""

    spark: SparkSession

    def read(self, topic: str) -> DataFrame:
        """Read all messages currently retained in the topic."""

    def subscribe(self, topic: str | None = None) -> DataFrame:
        """Stream one topic, or all topics, from the earliest offsets."""

    def subscribe_from_latest(self, topic: str, checkpoint: str) -> DataFrame:
        """Stream messages published after the query using ``checkpoint`` first started."""

    def publish(self, payloads_df: DataFrame, topic: str) -> None:
        """Publish each value of a single-column DataFrame as a UTF-8 message with no key."""


def open_broker(spark: SparkSession, location: str) -> Broker:
    """Return a ``KafkaBroker`` for ``kafka://host:port[,host:port]``, else a ``FolderBroker``.

    Kafka options, such as credentials, come from the ``spark.tillhouse.broker.*`` session config.
    """
    if location.startswith(_KAFKA_SCHEME):
        options = get_settings_by_prefix(spark, "spark.tillhouse.broker.")
        return KafkaBroker(spark, location.removeprefix(_KAFKA_SCHEME), options)
    return FolderBroker(spark, location)


def filter_by_topic(messages_df: DataFrame, topic: str) -> DataFrame:
    """Return the messages whose topic matches exactly."""
    return messages_df.filter(F.col("topic") == topic)


def _encode_payloads(payloads_df: DataFrame, column_name: str) -> DataFrame:
    return payloads_df.toDF(column_name).select(F.col(column_name).cast("binary"))


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka-backed broker. Requires Spark's Kafka connector and forwards ``options`` to it."""

    spark: SparkSession
    servers: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    messages_per_batch: int = 100_000_000

    def read(self, topic: str) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self._connection(), subscribe=topic
        )
        return from_kafka(reader.load())

    def subscribe(self, topic: str | None = None) -> DataFrame:
        # Exclude Kafka's internal topics, which start with two underscores.
        subscription = (
            {"subscribe": topic} if topic else {"subscribePattern": "(?!__).*"}
        )
        return self._stream(startingOffsets="earliest", **subscription)

    def subscribe_from_latest(self, topic: str, checkpoint: str) -> DataFrame:
        return self._stream(startingOffsets="latest", subscribe=topic)

    def publish(self, payloads_df: DataFrame, topic: str) -> None:
        writer = _encode_payloads(payloads_df, "value").write.format("kafka")
        writer.options(**self._connection(), topic=topic).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _stream(self, **options: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self._connection(), **options
        )
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", self.messages_per_batch).load()
        )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Rename Kafka connector columns to match the data lake's envelope schema."""
    return kafka_df.withColumnsRenamed(_KAFKA_COLUMNS).select(*MESSAGES_SCHEMA.names)


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by a directory of Parquet files. Does not support concurrent publishers."""

    spark: SparkSession
    folder: str
    bytes_per_batch: int | None = BYTES_PER_BATCH

    def read(self, topic: str) -> DataFrame:
        files.make_folder(self.spark, self.folder)
        reader = self.spark.read.schema(MESSAGES_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return filter_by_topic(reader.parquet(self.folder), topic)

    def subscribe(self, topic: str | None = None) -> DataFrame:
        messages_df = stream_table(
            self.spark, self.folder, MESSAGES_SCHEMA, self.bytes_per_batch
        )
        return filter_by_topic(messages_df, topic) if topic else messages_df

    def subscribe_from_latest(self, topic: str, checkpoint: str) -> DataFrame:
        start_offsets = BatchTable(
            self.spark,
            f"{checkpoint}/start_offsets",
            "msg_partition int, next_offset bigint",
        )
        if not start_offsets.exists():
            next_offset = (F.max("msg_offset") + 1).alias("next_offset")
            start_offsets.add(
                self.read(topic).groupBy("msg_partition").agg(next_offset)
            )
        is_new = F.col("next_offset").isNull() | (
            F.col("msg_offset") >= F.col("next_offset")
        )
        joined_df = self.subscribe(topic).join(
            start_offsets.read(), "msg_partition", "left"
        )
        return joined_df.filter(is_new).select(*MESSAGES_SCHEMA.names)

    def publish(self, payloads_df: DataFrame, topic: str) -> None:
        """Publish atomically, with one partition per task and offsets above all existing ones."""
        names = files.list_names(self.spark, self.folder)
        batch_ids = [
            name.removeprefix(_PUBLISHED_PREFIX)
            for name in names
            if name.startswith(_PUBLISHED_PREFIX)
        ]
        next_batch_id = max(map(int, batch_ids), default=0) + 1
        messages_df = _encode_payloads(payloads_df, "msg_value").withColumns(
            {
                "topic": F.lit(topic),
                "msg_partition": F.spark_partition_id(),
                "msg_offset": next_batch_id * _OFFSETS_PER_PUBLICATION
                + position_in_task(),
                "msg_timestamp": F.current_timestamp(),
                "msg_timestamp_type": F.lit(0),
                "msg_key": F.lit(None).cast("binary"),
            }
        )
        # Spark readers ignore directories whose names start with an underscore.
        staging_dir = f"{self.folder}/_{uuid4().hex}"
        messages_df.select(*MESSAGES_SCHEMA.names).write.parquet(staging_dir)
        files.reveal(
            self.spark, staging_dir, f"{self.folder}/{_PUBLISHED_PREFIX}{next_batch_id}"
        )
