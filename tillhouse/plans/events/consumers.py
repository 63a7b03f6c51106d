"""Consumer lag per consumer group and topic partition."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import load_tables

_PARTITION_KEYS = ["topic", "msg_partition"]
_EARLIEST_OFFSET = -(2**63)


def measure_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute each consumer group's lag in every partition of the topics it has offsets for.

    The latest commit is used even if it rewinds the offset; without one, every message is unread.
    Committed offsets split a partition into ranges, so each message is counted once for all groups.
    """
    latest_commit = F.max_by("next_offset", "commit_seq").alias("next_offset")
    committed_offsets = materialize(
        offsets.groupBy("group_id", *_PARTITION_KEYS).agg(latest_commit)
    )
    lag = materialize(_compute_lag_from_offsets(messages, committed_offsets))

    partitions = (
        lag.filter(F.col("last_offset").isNotNull()).select(*_PARTITION_KEYS).distinct()
    )
    group_partitions = (
        committed_offsets.select("group_id", "topic")
        .distinct()
        .join(partitions, "topic")
    )
    group_offsets = group_partitions.join(
        committed_offsets, ["group_id", *_PARTITION_KEYS], "full"
    )
    start_offsets = group_offsets.withColumn(
        "cut", F.coalesce("next_offset", F.lit(_EARLIEST_OFFSET))
    )
    return start_offsets.join(lag, [*_PARTITION_KEYS, "cut"], "left").select(
        "group_id",
        *_PARTITION_KEYS,
        "next_offset",
        "last_offset",
        F.zeroifnull("unread_messages").alias("unread_messages"),
        F.zeroifnull("unread_bytes").alias("unread_bytes"),
        "oldest_unread",
    )


def _compute_lag_from_offsets(
    messages: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Aggregate the messages at or after each ``cut`` (a partition start or committed offset)."""
    boundaries = committed_offsets.groupBy(*_PARTITION_KEYS).agg(
        F.collect_set("next_offset").alias("cuts")
    )
    lower_bounds = F.filter("cuts", lambda offset: offset <= F.col("msg_offset"))
    joined = skew_join(messages, boundaries, _PARTITION_KEYS, "left")
    range_stats = joined.groupBy(
        *_PARTITION_KEYS, F.array_max(lower_bounds).alias("cut")
    ).agg(
        F.count("*").alias("messages"),
        F.sum(F.octet_length("msg_value")).alias("bytes"),
        F.min("msg_timestamp").alias("oldest"),
        F.max("msg_offset").alias("last"),
    )
    range_stats = materialize(
        range_stats.withColumn("cut", F.coalesce("cut", F.lit(_EARLIEST_OFFSET)))
    )

    # Offset ranges with no messages still need an output row.
    committed_starts = boundaries.select(
        *_PARTITION_KEYS, F.explode("cuts").alias("cut")
    )
    range_starts = (
        range_stats.select(*_PARTITION_KEYS, F.lit(_EARLIEST_OFFSET))
        .union(committed_starts)
        .toDF(*_PARTITION_KEYS, "cut")
    )
    partition_window = Window.partitionBy(*_PARTITION_KEYS)
    cumulative_window = partition_window.orderBy(F.desc("cut"))
    return (
        range_starts.distinct()
        .join(range_stats, [*_PARTITION_KEYS, "cut"], "left")
        .select(
            *_PARTITION_KEYS,
            "cut",
            F.max("last").over(partition_window).alias("last_offset"),
            F.sum("messages").over(cumulative_window).alias("unread_messages"),
            F.sum("bytes").over(cumulative_window).alias("unread_bytes"),
            F.min("oldest").over(cumulative_window).alias("oldest_unread"),
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stopped streaming job's consumer lag over the retained messages."""
    return measure_lag(
        *load_tables(spark, data_dir, "topic_messages", "consumer_offsets")
    )
