"""Conversion funnel, cart abandonment and purchase attribution metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import DAY, WEEK, to_micros, micros_between
from tillhouse.operators.joins import skew_join
from tillhouse.operators.reshape import union_all
from tillhouse.operators.timelines import (
    summarize_lookback,
    with_subsequent_event_flags,
)
from tillhouse.plans.behaviour.actions import (
    USER_AND_PRODUCT,
    is_event_type,
    product_actions,
)
from tillhouse.plans.catalog.facts import with_product_facts
from tillhouse.schemas import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART, VIEW
from tillhouse.sources.tables import load_table, load_tables


def measure_funnel(
    events: DataFrame, products: DataFrame, within: timedelta = WEEK
) -> DataFrame:
    """Count the user-product pairs that reach the view, cart and purchase stages, per category.

    The stages must occur in that order, and at most ``within`` after the pair's first view.
    """

    def compute_next_stage(previous_stage: DataFrame, event_type: str) -> DataFrame:
        """Return the pairs that reach the next stage, with the earliest qualifying event time."""
        in_order = F.col("event_time") >= F.col("reached_at")
        in_window = micros_between("viewed_at", "event_time") <= to_micros(within)
        stage_events = skew_join(
            product_actions(events, event_type), previous_stage, USER_AND_PRODUCT
        )
        by_pair = stage_events.filter(in_order & in_window).groupBy(
            *USER_AND_PRODUCT, "viewed_at"
        )
        return by_pair.agg(F.min("event_time").alias("reached_at"))

    first_view = F.min("event_time")
    views = product_actions(events, VIEW).groupBy(*USER_AND_PRODUCT)
    stages = {
        "viewed": views.agg(
            first_view.alias("viewed_at"), first_view.alias("reached_at")
        )
    }
    stages["carted"] = compute_next_stage(stages["viewed"], ADD_TO_CART)
    stages["purchased"] = compute_next_stage(stages["carted"], PURCHASE)

    # Counting reached_at instead of rows lets Spark reuse each funnel stage's shuffle.
    product_counts = union_all(
        pairs.groupBy("product_id").agg(
            F.count("reached_at").alias("pairs"), F.lit(stage).alias("stage")
        )
        for stage, pairs in stages.items()
    )
    funnel = (
        with_product_facts(product_counts, products)
        .groupBy("category_id")
        .agg(
            *(
                F.sum(F.when(F.col("stage") == s, F.col("pairs")).otherwise(0)).alias(s)
                for s in stages
            )
        )
    )
    return funnel.withColumn("conversion", F.col("purchased") / F.col("viewed"))


def measure_abandonment(events: DataFrame, within: timedelta = DAY) -> DataFrame:
    """Count each product's cart additions by outcome and compute its abandonment rate.

    A purchase in the ``within`` window takes precedence over a removal. An addition with neither
    counts as abandoned.
    """
    outcomes = with_subsequent_event_flags(
        product_actions(events, ADD_TO_CART).drop("event_type").distinct(),
        product_actions(events, PURCHASE, REMOVE_FROM_CART),
        USER_AND_PRODUCT,
        "event_time",
        within,
        {
            "bought": is_event_type(PURCHASE),
            "taken_out": is_event_type(REMOVE_FROM_CART),
        },
    )
    is_purchased = F.col("bought")
    is_removed = F.col("taken_out")
    counts = outcomes.groupBy("product_id").agg(
        F.count("*").alias("additions"),
        F.count_if(is_purchased).alias("purchased"),
        F.count_if(~is_purchased & is_removed).alias("removed"),
        F.count_if(~is_purchased & ~is_removed).alias("abandoned"),
    )
    return counts.withColumn(
        "abandonment_rate", F.col("abandoned") / F.col("additions")
    )


def attribute_purchases(events: DataFrame, days: int = 7) -> DataFrame:
    """For each purchase, summarize the user's views of that product in the preceding ``days``."""
    purchases, views = (
        product_actions(events, event_type).drop("event_type").distinct()
        for event_type in (PURCHASE, VIEW)
    )
    summary = summarize_lookback(
        purchases, views, USER_AND_PRODUCT, "event_time", DAY, days
    )
    return summary.withColumnsRenamed(
        {
            "event_time": "purchase_time",
            "count": "views",
            "first": "first_view_time",
            "last": "last_view_time",
        }
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-to-purchase funnel per category with a one-week conversion window."""
    return measure_funnel(*load_tables(spark, data_dir, "user_events", "products"))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cart abandonment per product with a one-day window."""
    return measure_abandonment(load_table(spark, data_dir, "user_events"))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the product views in the week before each purchase."""
    return attribute_purchases(load_table(spark, data_dir, "user_events"))
