"""Item-based collaborative filtering on purchase history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.cooccurrence import RANKING_DECIMALS, ItemCooccurrence
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import top_k
from tillhouse.plans.behaviour.actions import USER_AND_PRODUCT, is_event_type
from tillhouse.schemas import PURCHASE
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_table, overwrite_table


def recommend_by_purchases(
    events: DataFrame,
    neighbour_table: str,
    output: str,
    neighbours: int = 20,
    count: int = 10,
) -> DataFrame:
    """Write each product's nearest neighbours, then each buyer's top recommendations.

    Neighbours are ranked by the cosine similarity of their buyer sets. A candidate's score is the
    sum of its similarities to the user's purchased products that have it as a neighbour.
    """
    valid_purchases = events.filter(
        is_event_type(PURCHASE) & (F.col("user_id") != "") & (F.col("product_id") != "")
    )
    purchase_pairs = materialize(valid_purchases.select(*USER_AND_PRODUCT).distinct())

    similar_items = ItemCooccurrence(
        purchase_pairs.toDF("group", "item")
    ).strongest_partners(neighbours, by_cosine=True)
    item_neighbours = similar_items.select("a.item", "rank", "b.item", "cosine")
    item_neighbours = overwrite_table(
        item_neighbours.toDF("product_id", "rank", "neighbour_id", "similarity"),
        neighbour_table,
    )

    scores = (
        skew_join(purchase_pairs, item_neighbours, ["product_id"])
        .groupBy("user_id", F.col("neighbour_id").alias("product_id"))
        .agg(F.sum("similarity").alias("score"))
        .join(purchase_pairs, USER_AND_PRODUCT, "left_anti")
    )
    ranked = top_k(
        scores, ["user_id"], [-F.round("score", RANKING_DECIMALS), "product_id"], count
    )
    return overwrite_table(
        ranked.select("user_id", "rank", "product_id", "score"), output
    )


def item_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten products per buyer, excluding those already purchased."""
    scratch_dir = create_scratch_folder(spark, "serving")
    events = load_table(spark, data_dir, "user_events")
    return recommend_by_purchases(
        events, f"{scratch_dir}/neighbours", f"{scratch_dir}/by_purchases"
    )
