"""Topic health reports: payload schema drift, partition audits and arrival delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import DAY, HOUR, utc_date
from tillhouse.functions.payloads import json_type, parse_strict_json, try_decode_utf8
from tillhouse.functions.values import floor_div
from tillhouse.operators.joins import filter_not_null
from tillhouse.operators.ordering import with_previous
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.plans.events.decoding import arrival_delay, decode_events
from tillhouse.schemas import EVENT_PAYLOAD_SCHEMA, EVENT_TOPIC
from tillhouse.sources.broker import filter_by_topic
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import load_for_parsing, load_table


def discover_fields(messages: DataFrame) -> DataFrame:
    """List each top-level payload field and JSON type, and when it was first and last seen."""
    payloads = filter_by_topic(messages, EVENT_TOPIC).withColumn(
        "text", try_decode_utf8("msg_value")
    )
    field_map = F.try_variant_get(
        parse_strict_json("text"), "$", "map<string, variant>"
    )
    fields = payloads.select(
        "msg_timestamp", F.explode(field_map).alias("field_name", "value")
    )
    field_stats = fields.groupBy(
        "field_name", json_type("value").alias("json_type")
    ).agg(
        F.count("*").alias("messages"),
        F.min("msg_timestamp").alias("first_seen"),
        F.max("msg_timestamp").alias("last_seen"),
    )
    return field_stats.withColumn(
        "declared", F.col("field_name").isin(*EVENT_PAYLOAD_SCHEMA.names)
    )


def audit_partitions(messages: DataFrame, offsets_per_task: int = 100_000) -> DataFrame:
    """Report volume, offset gaps and out-of-order timestamps for each topic partition."""
    keys = ["topic", "msg_partition"]
    order_by = ["msg_offset", "msg_timestamp"]
    sizes = messages.select(
        *keys, *order_by, F.octet_length("msg_value").alias("bytes")
    )
    lagged = with_previous(
        sizes, keys, order_by, floor_div(F.col("msg_offset"), offsets_per_task)
    )

    previous = F.col("previous")
    offset_gap = F.col("msg_offset") - previous["msg_offset"] - 1
    return lagged.groupBy(*keys).agg(
        F.count("*").alias("messages"),
        F.zeroifnull(F.sum("bytes")).alias("payload_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(offset_gap > 0).alias("gaps"),
        F.zeroifnull(F.sum(offset_gap)).alias("missing_offsets"),
        F.count_if(F.col("msg_timestamp") < previous["msg_timestamp"]).alias(
            "backward_steps"
        ),
    )


def measure_delays(messages: DataFrame) -> DataFrame:
    """Summarize daily broker arrival delays in seconds, to help choose a late-data threshold."""
    events = filter_not_null(
        decode_events(messages, keep=["msg_timestamp"]), "timestamp"
    )
    delay_secs = (arrival_delay() / 1e6).alias("delay")
    delays = materialize(
        events.select(utc_date("msg_timestamp").alias("arrival_date"), delay_secs)
    )

    delay = F.col("delay")
    counts = delays.groupBy("arrival_date").agg(
        F.count("*").alias("messages"),
        F.count_if(delay < 0).alias("early"),
        F.count_if(delay > HOUR.total_seconds()).alias("over_hour"),
        F.count_if(delay > DAY.total_seconds()).alias("over_day"),
    )
    quantiles = {"median_delay": 0.5, "p99_delay": 0.99}
    return counts.join(
        exact_quantiles(delays, ["arrival_date"], "delay", quantiles), "arrival_date"
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types found in the retained event messages."""
    return discover_fields(load_for_parsing(spark, data_dir, "topic_messages"))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every topic partition in the retained messages."""
    return audit_partitions(load_table(spark, data_dir, "topic_messages"))


def event_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delays for the retained event messages."""
    return measure_delays(load_for_parsing(spark, data_dir, "topic_messages"))
