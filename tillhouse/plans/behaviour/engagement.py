"""Gold table of daily product engagement, updated incrementally to handle late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.operators.joins import filter_not_null
from tillhouse.operators.timelines import filter_to_matching_slots
from tillhouse.plans.behaviour.actions import deduplicate_events, funnel_step_counts
from tillhouse.schemas import EVENTS_SCHEMA
from tillhouse.sources.replay import replay_in_order
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import load_table, overwrite_partitions, read_table

ENGAGEMENT_SCHEMA = (
    "event_date date, product_id string, views bigint, carts bigint, purchases bigint,"
    " visitors bigint"
)


def update_engagement(load: DataFrame, history: DataFrame, output: str) -> None:
    """Recompute the date partitions affected by ``load`` in the gold table at ``output``.

    ``history`` is the event table and must already include ``load``. Other dates are neither read
    nor rewritten. The update is idempotent, so a load or an interrupted run can be retried.
    """
    affected_events = filter_to_matching_slots(
        history, filter_not_null(load, "product_id", "event_time"), "event_time"
    )
    counts = (
        deduplicate_events(affected_events, "product_id")
        .groupBy(utc_date("event_time").alias("event_date"), "product_id")
        .agg(*funnel_step_counts(), F.count_distinct("user_id").alias("visitors"))
    )
    overwrite_partitions(counts, output, ["event_date"])


def daily_product_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the engagement table by replaying the event history in batches, including late data."""
    silver_path = create_scratch_folder(spark, "silver")
    gold_path = create_scratch_folder(spark, "engagement")
    reader = spark.read.schema(EVENTS_SCHEMA).option("recursiveFileLookup", True)
    for batch_path in replay_in_order(
        load_table(spark, data_dir, "user_events"), silver_path
    ):
        update_engagement(
            reader.parquet(batch_path), reader.parquet(silver_path), gold_path
        )
    return read_table(spark, gold_path, ENGAGEMENT_SCHEMA)
