"""Build and analyse the graph of user transitions between product pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import HOUR, to_micros, micros_between, time_bucket
from tillhouse.operators.communities import find_communities
from tillhouse.operators.ordering import top_k, with_previous
from tillhouse.operators.pagerank import pagerank
from tillhouse.plans.behaviour.actions import product_actions
from tillhouse.plans.behaviour.sessions import SESSION_GAP
from tillhouse.schemas import VIEW
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import load_table


def count_view_transitions(events: DataFrame) -> DataFrame:
    """Return edges from ``source`` to ``target`` product, with the transition count as ``weight``.

    A transition is two consecutive views of different products by one user within a session.
    """
    views = product_actions(events, VIEW).drop("event_type").distinct()
    lagged = with_previous(
        views,
        ["user_id"],
        ["event_time", "product_id"],
        time_bucket("event_time", HOUR),
    )
    previous = F.col("previous")
    is_transition = (previous["product_id"] != F.col("product_id")) & (
        micros_between(previous["event_time"], "event_time") <= to_micros(SESSION_GAP)
    )
    transitions = (
        lagged.filter(is_transition)
        .groupBy(previous["product_id"], "product_id")
        .count()
    )
    return materialize(transitions.toDF("source", "target", "weight"))


def rank_next_products(events: DataFrame, count: int = 5) -> DataFrame:
    """Rank the products most often viewed after each product, with transition probabilities."""
    transitions = count_view_transitions(events).toDF(
        "product_id", "next_product_id", "moves"
    )
    totals = transitions.groupBy("product_id").agg(F.sum("moves").alias("total"))
    ranked = top_k(
        transitions, ["product_id"], [F.desc("moves"), "next_product_id"], count
    )
    probability = (F.col("moves") / F.col("total")).alias("probability")
    return ranked.join(totals, "product_id").select(
        "product_id", "rank", "next_product_id", "moves", probability
    )


def score_products(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of every product in the transition graph."""
    return pagerank(count_view_transitions(events), iterations).toDF(
        "product_id", "score"
    )


def group_browsed_products(events: DataFrame) -> DataFrame:
    """Detect communities of products with more transitions between them than expected by chance."""
    return find_communities(count_view_transitions(events)).toDF(
        "product_id", "community_id", "community_size"
    )


def viewed_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often viewed after each product."""
    return rank_next_products(load_table(spark, data_dir, "user_events"))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product PageRank scores from the transitions in the event history."""
    return score_products(load_table(spark, data_dir, "user_events"))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of products that are browsed together, without using catalog categories."""
    return group_browsed_products(load_table(spark, data_dir, "user_events"))
