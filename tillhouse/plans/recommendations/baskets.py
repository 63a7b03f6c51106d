"""Market basket analysis. A basket is the set of products one user bought on one UTC day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.operators.cooccurrence import ItemCooccurrence
from tillhouse.operators.joins import skew_join
from tillhouse.operators.reshape import symmetrize_pairs, build_struct
from tillhouse.plans.behaviour.actions import product_actions
from tillhouse.schemas import PURCHASE
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import load_table


def rank_basket_partners(
    events: DataFrame, count: int = 5, min_baskets: int = 2
) -> DataFrame:
    """Rank each product's most frequently co-purchased products, with confidence and lift."""
    basket_items, num_baskets = _build_baskets(events)
    confidence = F.col("shared") / F.col("a.support")
    return (
        ItemCooccurrence(basket_items, min_baskets)
        .strongest_partners(count)
        .select(
            F.col("a.item").alias("product_id"),
            "rank",
            F.col("b.item").alias("partner_id"),
            F.col("shared").alias("shared_baskets"),
            confidence.alias("confidence"),
            (confidence * num_baskets / F.col("b.support")).alias("lift"),
        )
    )


def mine_rules(
    events: DataFrame, min_baskets: int = 3, min_confidence: float = 0.2
) -> DataFrame:
    """Mine association rules with one or two antecedent products and a single consequent."""
    basket_items, num_baskets = _build_baskets(events)
    cooccurrence = ItemCooccurrence(basket_items, min_baskets)
    pairs = materialize(cooccurrence.pairs())

    pair_rules = symmetrize_pairs(pairs, "a", "b").select(
        F.array("a.item").alias("antecedent"),
        F.col("a.support").alias("antecedent_baskets"),
        F.col("b").alias("predicted"),
        "shared",
    )
    rule_structs = [
        build_struct(
            antecedent=F.sort_array(F.array(f"{x}.item", f"{y}.item")),
            predicted=F.col(z),
        )
        for x, y, z in ("abc", "acb", "bca")
    ]
    pair_support = pairs.select(F.sort_array(F.array("a.item", "b.item")), "shared")
    triple_rules = skew_join(
        cooccurrence.triples(pairs).select(F.inline(F.array(*rule_structs)), "shared"),
        pair_support.toDF("antecedent", "antecedent_baskets"),
        ["antecedent"],
    )

    confidence = F.col("shared") / F.col("antecedent_baskets")
    return (
        pair_rules.unionByName(triple_rules)
        .filter(confidence >= min_confidence)
        .select(
            "antecedent",
            F.col("predicted.item").alias("consequent"),
            F.col("shared").alias("baskets"),
            confidence.alias("confidence"),
            (confidence * num_baskets / F.col("predicted.support")).alias("lift"),
        )
    )


def _build_baskets(events: DataFrame) -> tuple[DataFrame, int]:
    """Return the basket items as distinct (``group``, ``item``) rows, and the basket count."""
    basket_key = build_struct(user_id=F.col("user_id"), day=utc_date("event_time"))
    purchases = product_actions(events, PURCHASE).select(basket_key, "product_id")
    basket_items = materialize(purchases.toDF("group", "item").distinct())
    return basket_items, basket_items.select("group").distinct().count()


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often bought with each product."""
    return rank_basket_partners(load_table(spark, data_dir, "user_events"))


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules with minimum support of 3 baskets and minimum confidence of 0.2."""
    return mine_rules(load_table(spark, data_dir, "user_events"))
