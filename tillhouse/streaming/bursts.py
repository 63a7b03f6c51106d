"""Alerts for IP addresses whose event rate suggests crawler traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import HOUR, MINUTE, time_bucket_start
from tillhouse.operators.joins import skew_join, filter_not_null
from tillhouse.operators.timelines import filter_to_matching_slots
from tillhouse.sources.batch_table import BatchTable
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_table
from tillhouse.streaming.running import for_each_batch, replay_rows

_KEYS = ["ip_address", "minute_start"]
_GROUP_KEYS = ["minute_start", "ip_address", "user_id", "product_id"]
_COUNTS_SCHEMA = "ip_address string, minute_start timestamp, user_id string, product_id string, count bigint"
_ALERTS_SCHEMA = "ip_address string, minute_start timestamp, events bigint, users bigint, products bigint"


def detect_bursts(
    event_stream: DataFrame,
    output: str,
    checkpoint: str,
    threshold: int = 30,
    table_format: str = "parquet",
    follow: bool = False,
) -> StreamingQuery:
    """Upsert one alert per IP address and UTC minute with at least ``threshold`` events.

    Late events always count, so exact distinct counts require retaining about one entry per event
    indefinitely. The counts are therefore stored in a table in the checkpoint directory instead of
    in the state store. They are sorted by time, and each micro-batch reads only the affected hours
    and re-aggregates only the affected minutes.
    """
    spark = event_stream.sparkSession
    counts_table = BatchTable(spark, f"{checkpoint}/tallies", _COUNTS_SCHEMA)
    alerts_table = _open_alerts_table(spark, output, table_format)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.append(
            _aggregate_and_sort_counts(batch_df.withColumn("count", F.lit(1))), batch_id
        )
        batch_counts = counts_table.read_last()
        candidate_counts = filter_to_matching_slots(
            counts_table.read(), batch_counts, "minute_start", HOUR
        )
        affected_counts = skew_join(
            candidate_counts, batch_counts.select(*_KEYS).distinct(), _KEYS, "left_semi"
        )
        totals = affected_counts.groupBy(*_KEYS).agg(F.sum("count").alias("events"))
        bursts = materialize(totals.filter(F.col("events") >= threshold))
        alerts = (
            skew_join(candidate_counts, bursts, _KEYS)
            .groupBy(*_KEYS, "events")
            .agg(
                F.count_distinct("user_id").alias("users"),
                F.count_distinct("product_id").alias("products"),
            )
        )
        alerts_table.upsert(alerts, batch_id)
        counts_table.fold(_aggregate_and_sort_counts)

    events = filter_not_null(event_stream, "ip_address", "event_time")
    bucketed_events = events.withColumn(
        "minute_start", time_bucket_start("event_time", MINUTE)
    )
    return for_each_batch(
        bucketed_events.select(*_GROUP_KEYS), update_alerts, checkpoint, follow
    )


def read_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Return the current burst alerts."""
    return _open_alerts_table(spark, output).read()


def _aggregate_and_sort_counts(tallies: DataFrame) -> DataFrame:
    return (
        tallies.groupBy(*_GROUP_KEYS)
        .agg(F.sum("count").alias("count"))
        .orderBy(*_GROUP_KEYS)
    )


def _open_alerts_table(
    spark: SparkSession, output: str, table_format: str | None = None
) -> KeyedTable:
    return KeyedTable(spark, output, _ALERTS_SCHEMA, _KEYS, table_format)


def stream_ip_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event history and return the resulting burst alerts."""
    output = create_scratch_folder(spark, "bursts")
    replay_rows(load_table(spark, data_dir, "user_events"), detect_bursts, output)
    return read_bursts(spark, output)
