"""End-to-end lakehouse pipeline from CSV exports and the event topic to daily category revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import utc_date
from tillhouse.functions.values import positive_or_null
from tillhouse.operators.joins import skew_join, filter_not_null
from tillhouse.plans.catalog.dimension import build_dimension
from tillhouse.plans.catalog.exports import restore_catalog_exports
from tillhouse.plans.events.decoding import decode_events
from tillhouse.plans.events.event_table import EventTable
from tillhouse.schemas import EVENT_TOPIC, PURCHASE
from tillhouse.sources.broker import Broker
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.streaming.running import for_each_batch, replay_topics
from tillhouse.streaming.state import ROCKSDB_STATE_STORE_CONF, deduplicate_stream

UNKNOWN_CATEGORY = "(unknown)"

_KEYS = ["event_date", "category"]
_REVENUE_SCHEMA = "event_date date, category string, purchases bigint, revenue double"


def run_lakehouse(
    broker: Broker,
    products_csv: str,
    categories_csv: str,
    lake: str,
    checkpoint: str,
    table_format: str = "parquet",
    follow: bool = False,
) -> StreamingQuery:
    """Refresh the product dimension, then stream events to silver and revenue to gold.

    Maintains ``gold/product_dimension``, ``silver/events`` and ``gold/category_revenue`` under
    ``lake``. Each purchase is counted once, even if it is redelivered or late, using the price in
    the dimension when it first arrives.
    """
    spark = broker.spark
    product_dimension = build_dimension(
        spark,
        products_csv,
        categories_csv,
        f"{lake}/gold/product_dimension",
        table_format,
    )
    product_lookup = materialize(
        product_dimension.groupBy("product_id").agg(
            F.min(positive_or_null("price")).alias("price"),
            F.min("category").alias("category"),
        )
    )
    silver_table = EventTable(spark, f"{lake}/silver/events", table_format)
    gold_table = _revenue_table(spark, lake, table_format)

    def write_layers(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df, spark)
        silver_table.append(materialized_df.filter(~F.col("is_sale")), batch_id)
        batch_revenue = _aggregate_revenue(
            materialized_df.filter("is_sale"), product_lookup
        )
        gold_table.upsert(
            gold_table.plus_stored(batch_revenue, "purchases", "revenue"), batch_id
        )

    events = decode_events(broker.subscribe(EVENT_TOPIC))
    sales = deduplicate_stream(
        filter_not_null(events, "timestamp").filter(F.col("event_type") == PURCHASE)
    )
    # Union all events with the deduplicated sales so both layers share one query and checkpoint.
    combined = events.withColumn("is_sale", F.lit(False)).union(
        sales.select("*", F.lit(True))
    )
    return for_each_batch(
        combined, write_layers, checkpoint, follow, ROCKSDB_STATE_STORE_CONF
    )


def read_revenue(spark: SparkSession, lake: str) -> DataFrame:
    """Return the current purchase count and revenue per UTC day and category."""
    return _revenue_table(spark, lake).read()


def _revenue_table(
    spark: SparkSession, lake: str, table_format: str | None = None
) -> KeyedTable:
    return KeyedTable(
        spark, f"{lake}/gold/category_revenue", _REVENUE_SCHEMA, _KEYS, table_format
    )


def _aggregate_revenue(sales: DataFrame, product_lookup: DataFrame) -> DataFrame:
    daily_counts = sales.groupBy(
        utc_date("timestamp").alias("event_date"), "product_id"
    ).count()
    category = F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category")
    enriched_counts = skew_join(daily_counts, product_lookup, ["product_id"], "left")
    return enriched_counts.groupBy("event_date", category).agg(
        F.sum("count").alias("purchases"),
        F.zeroifnull(F.sum(F.col("count") * F.col("price"))).alias("revenue"),
    )


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers over the exports and retained messages and return daily category revenue."""
    lake = create_scratch_folder(spark, "lake")
    replay_topics(
        spark, data_dir, run_lakehouse, *restore_catalog_exports(spark, data_dir), lake
    )
    return read_revenue(spark, lake)
