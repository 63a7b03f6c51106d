"""Gold table of user features for model training."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_before, to_utc, utc_date
from tillhouse.operators.joins import filter_not_null
from tillhouse.plans.behaviour.actions import (
    FUNNEL_STEPS,
    deduplicate_events,
    is_event_type,
    funnel_step_counts,
)
from tillhouse.plans.catalog.facts import with_product_facts
from tillhouse.plans.periods import CUTOFF
from tillhouse.schemas import PURCHASE
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import load_tables, overwrite_table


def build_user_features(
    events: DataFrame, products: DataFrame, output: str, cutoff: datetime
) -> DataFrame:
    """Write each user's recency, frequency, spend and most-viewed category as of ``cutoff``.

    Each cutoff has its own partition directory under ``output``; a rerun overwrites only that one.
    """
    cutoff = to_utc(cutoff)
    prior_events = filter_not_null(events, "user_id").filter(
        is_before("event_time", cutoff)
    )

    enriched = with_product_facts(deduplicate_events(prior_events), products)
    category_metrics = enriched.groupBy("user_id", "category_id").agg(
        *funnel_step_counts(),
        F.sum(F.when(is_event_type(PURCHASE), F.col("price"))).alias("spend"),
    )
    is_viewed_category = F.col("category_id").isNotNull() & (F.col("views") > 0)
    category_sort_key = F.when(
        is_viewed_category, F.struct(-F.col("views"), "category_id")
    )
    shopping_features = category_metrics.groupBy("user_id").agg(
        *(F.sum(step).alias(step) for step in FUNNEL_STEPS),
        F.zeroifnull(F.sum("spend")).alias("spend"),
        F.min(category_sort_key)["category_id"].alias("top_category_id"),
    )

    active_days = prior_events.select(
        "user_id", utc_date("event_time").alias("day")
    ).distinct()
    activity_features = active_days.groupBy("user_id").agg(
        F.count("*").alias("active_days"),
        F.datediff(F.lit(cutoff.date()), F.max("day")).alias("recency_days"),
    )
    features = shopping_features.join(activity_features, "user_id").select(
        "user_id",
        *FUNNEL_STEPS,
        "active_days",
        "recency_days",
        "spend",
        "top_category_id",
    )
    return overwrite_table(features, f"{output}/cutoff={cutoff:%Y%m%dT%H%M%SZ}")


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user features as of the default cutoff."""
    events, products = load_tables(spark, data_dir, "user_events", "products")
    return build_user_features(
        events, products, create_scratch_folder(spark, "features"), CUTOFF
    )
