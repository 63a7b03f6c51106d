"""Streaming jobs that track shopping cart contents and cart-to-purchase conversions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import HOUR, time_bucket
from tillhouse.functions.values import null_as_false
from tillhouse.operators.joins import null_safe_anti_join, filter_not_null
from tillhouse.plans.events.decoding import decode_events_of_type, is_timely
from tillhouse.schemas import ADD_TO_CART, EVENT_TOPIC, PURCHASE, REMOVE_FROM_CART
from tillhouse.sources.broker import Broker
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import load_table, open_table, read_table
from tillhouse.streaming.lateness import (
    for_each_batch_capturing_late,
    late_table,
    watermark_delay,
)
from tillhouse.streaming.running import for_each_batch, replay_rows, replay_topics
from tillhouse.streaming.state import ROCKSDB_STATE_STORE_CONF, read_state_store

_NUM_SALT_BUCKETS = 1024
_KEYS = ["user_id", "product_id"]
_CARTS_SCHEMA = "user_id string, product_id string, added_at timestamp"
_CONVERSIONS_SCHEMA = (
    "user_id string, product_id string, cart_time timestamp, purchase_time timestamp"
)


def track_carts(
    event_stream: DataFrame,
    output: str,
    checkpoint: str,
    table_format: str = "parquet",
    follow: bool = False,
) -> StreamingQuery:
    """Maintain a table of cart items whose latest addition is after any removal or purchase.

    Removed and purchased items stay in state so that a late add-to-cart event cannot reinsert them.
    """
    carts_table = _open_carts_table(event_stream.sparkSession, output, table_format)
    is_addition = F.col("event_type") == ADD_TO_CART
    latest_event_times = (
        filter_not_null(event_stream, *_KEYS, "event_time")
        .filter(F.col("event_type").isin(ADD_TO_CART, REMOVE_FROM_CART, PURCHASE))
        .groupBy(*_KEYS)
        .agg(
            F.max(F.when(is_addition, F.col("event_time"))).alias("added_at"),
            F.max(F.when(~is_addition, F.col("event_time"))).alias("closed_at"),
        )
    )
    is_closed = F.col("added_at").isNull() | null_as_false(
        F.col("closed_at") >= F.col("added_at")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        carts_table.upsert(batch_df, batch_id, delete_if=is_closed)

    return for_each_batch(
        latest_event_times, upsert_batch, checkpoint, follow, ROCKSDB_STATE_STORE_CONF
    )


def read_carts(spark: SparkSession, output: str) -> DataFrame:
    """Return the items currently in each user's cart."""
    return _open_carts_table(spark, output).read()


def match_conversions(
    broker: Broker,
    output: str,
    checkpoint: str,
    within: timedelta = HOUR,
    tolerance: timedelta = HOUR,
    partition_lag: timedelta = HOUR,
    table_format: str = "parquet",
    follow: bool = False,
) -> StreamingQuery:
    """Join each cart addition to every subsequent purchase ``within`` the window and append the pairs.

    An unmatched addition is emitted with a null ``purchase_time`` once the watermark rules out a match.
    Messages lagging other partitions by more than ``partition_lag`` are saved for ``read_late_messages``.
    """
    messages = broker.subscribe(EVENT_TOPIC)
    has_join_keys = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    is_eligible = (
        has_join_keys
        & F.col("event_type").isin(ADD_TO_CART, PURCHASE)
        & is_timely(tolerance)
    )

    def deduplicate_events(event_type: str, time_col: str) -> DataFrame:
        envelope_cols = ["msg_offset", "msg_timestamp"]
        events = decode_events_of_type(messages, event_type, envelope_cols).filter(
            is_eligible
        )
        salt = F.pmod("msg_offset", F.lit(_NUM_SALT_BUCKETS)).alias("salt")
        salted_events = events.select(*_KEYS, F.col("timestamp").alias(time_col), salt)
        salted_events = salted_events.withWatermark(
            time_col, watermark_delay(tolerance, partition_lag)
        )
        # Deduplicate with a salt first to spread hot keys across tasks before the final pass.
        return salted_events.dropDuplicates().drop("salt").dropDuplicates()

    # Adding a time bucket to the join key spreads a hot (user, product) key across tasks, and
    # compares each addition only with purchases in the same bucket or the next.
    purchase_bucket = time_bucket("purchase_time", within)
    additions = deduplicate_events(ADD_TO_CART, "cart_time").withColumn(
        "slot", time_bucket("cart_time", within)
    )
    purchases = deduplicate_events(PURCHASE, "purchase_time").withColumn(
        "slot", F.explode(F.array(purchase_bucket - 1, purchase_bucket))
    )
    join_condition = [
        F.col(f"added.{key}") == F.col(f"bought.{key}") for key in (*_KEYS, "slot")
    ] + [
        F.col("purchase_time") >= F.col("cart_time"),
        F.col("purchase_time") <= F.col("cart_time") + F.lit(within),
    ]
    joined_df = additions.alias("added").join(
        purchases.alias("bought"), join_condition, "left"
    )
    conversions = joined_df.select(
        "added.user_id", "added.product_id", "cart_time", "purchase_time"
    )
    write_batch = open_table(
        broker.spark, output, _CONVERSIONS_SCHEMA, table_format
    ).append
    expiry = F.when(is_eligible, F.col("timestamp"))
    dead_letter_table = late_table(broker.spark, output, table_format)
    return for_each_batch_capturing_late(
        conversions,
        write_batch,
        messages,
        expiry,
        tolerance,
        dead_letter_table,
        checkpoint,
        follow,
        mode="append",
    )


def read_conversions(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Return a stopped job's output, plus additions pending in state with a null ``purchase_time``."""
    emitted_df = read_table(spark, output, _CONVERSIONS_SCHEMA)
    state_df = read_state_store(spark, checkpoint, joinSide="left")
    if state_df is None:
        return emitted_df
    join_keys = [*_KEYS, "cart_time"]
    pending_df = null_safe_anti_join(state_df.select(*join_keys), emitted_df, join_keys)
    return emitted_df.unionByName(pending_df, allowMissingColumns=True)


def _open_carts_table(
    spark: SparkSession, output: str, table_format: str | None = None
) -> KeyedTable:
    return KeyedTable(spark, output, _CARTS_SCHEMA, _KEYS, table_format)


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event history and return the resulting cart contents."""
    output = create_scratch_folder(spark, "carts")
    replay_rows(load_table(spark, data_dir, "user_events"), track_carts, output)
    return read_carts(spark, output)


def stream_cart_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all retained event messages and return cart additions with any matching purchases."""
    output = create_scratch_folder(spark, "conversions")
    return read_conversions(
        spark, output, replay_topics(spark, data_dir, match_conversions, output)
    )
