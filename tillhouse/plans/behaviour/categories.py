"""Revenue and reach by category over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date, week_start
from tillhouse.operators.joins import filter_not_null
from tillhouse.operators.sketches import distinct_sketch
from tillhouse.plans.behaviour.actions import deduplicate_events, is_event_type
from tillhouse.plans.catalog.facts import with_product_facts
from tillhouse.schemas import PURCHASE
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import load_tables, overwrite_table

# Aggregation levels of the category and week cube, indexed by grouping id.
_AGGREGATION_LEVELS = ["category_week", "category", "week", "total"]


def roll_up_revenue(events: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate purchases, distinct buyers and revenue over a cube of category and week."""
    purchases = deduplicate_events(events.filter(is_event_type(PURCHASE)), "event_time")
    with_week = purchases.withColumn("week_start", week_start(utc_date("event_time")))
    cube = (
        with_product_facts(with_week, products)
        .cube("category_id", "week_start")
        .agg(
            F.lit(_AGGREGATION_LEVELS)[F.grouping_id()].alias("level"),
            F.count("*").alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            F.zeroifnull(F.sum("price")).alias("revenue"),
        )
    )
    return cube.select(
        "level", "category_id", "week_start", "purchases", "buyers", "revenue"
    )


def sketch_daily_visitors(
    events: DataFrame, products: DataFrame, output: str
) -> DataFrame:
    """Write a mergeable HyperLogLog sketch of the visitors for each category and UTC day."""
    visits = with_product_facts(
        filter_not_null(events, "user_id", "event_time"), products
    )
    sketches = (
        filter_not_null(visits, "category_id")
        .groupBy("category_id", utc_date("event_time").alias("event_date"))
        .agg(distinct_sketch(F.col("user_id")).alias("visitors"))
    )
    return overwrite_table(sketches, output)


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate weekly distinct visitors per category by merging the daily sketches."""
    return sketches.groupBy(
        "category_id", week_start("event_date").alias("week_start")
    ).agg(
        F.count("*").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("users_estimate"),
    )


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue rollup for the event history, using the stored catalog prices."""
    return roll_up_revenue(*load_tables(spark, data_dir, "user_events", "products"))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of daily sketches and use it to estimate each category's weekly reach."""
    output = f"{create_scratch_folder(spark, 'gold')}/daily_visitors"
    events, products = load_tables(spark, data_dir, "user_events", "products")
    return estimate_weekly_reach(sketch_daily_visitors(events, products, output))
