"""Streaming user registration and the consumer for its notifications."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.payloads import try_decode_utf8
from tillhouse.plans.users.registration import (
    UserRegistry,
    created_users,
    create_scratch_locations,
)
from tillhouse.schemas import NOTIFICATION_TOPIC
from tillhouse.sources.batch_table import BatchTable
from tillhouse.sources.broker import Broker
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_table
from tillhouse.streaming.running import for_each_batch, replay_rows, replay_topics

logger = logging.getLogger(__name__)

CONSUMED_SCHEMA = "msg_partition int, msg_offset bigint, message string"


def register_continuously(
    request_stream: DataFrame,
    broker: Broker,
    user_table: str,
    ledger: str,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Process sign-up requests as they arrive, keeping emails and IDs unique across restarts."""
    registry = UserRegistry(broker, user_table, ledger)

    def register_batch(requests: DataFrame, _batch_id: int) -> None:
        registry.register(materialize(requests, broker.spark))

    return for_each_batch(request_stream, register_batch, checkpoint, follow)


def consume_notices(
    broker: Broker, output: str, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Store each notification as text. Undecodable messages are stored as null with a warning."""
    output_table = BatchTable(broker.spark, output, CONSUMED_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_table.append(batch_df, batch_id)
        undecodable_count = (
            output_table.read_last().filter(F.col("message").isNull()).count()
        )
        if undecodable_count:
            logger.warning(
                "Batch %d holds %d unreadable notices", batch_id, undecodable_count
            )

    messages = broker.subscribe(NOTIFICATION_TOPIC).withColumn(
        "message", try_decode_utf8("msg_value")
    )
    return for_each_batch(
        messages.select(*output_table.schema.names), write_batch, checkpoint, follow
    )


def stream_user_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sign-up requests against a copy of the user table and return the new users."""
    locations = create_scratch_locations(spark, data_dir)
    requests = load_table(spark, data_dir, "signup_requests")
    replay_rows(requests, register_continuously, *locations, order_by="request_seq")
    registry = UserRegistry(*locations)
    registrations = created_users(registry.ledger.read()).select("request_seq", "id")
    return registrations.join(registry.users.read(), "id").select(
        "request_seq", "id", "name", "email"
    )


def notification_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all retained notifications, as read by a new consumer."""
    output = create_scratch_folder(spark, "notices")
    replay_topics(spark, data_dir, consume_notices, output, topic=NOTIFICATION_TOPIC)
    return BatchTable(spark, output, CONSUMED_SCHEMA).read()
