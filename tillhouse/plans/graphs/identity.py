"""Entity resolution: group product variants and cluster users into households."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import fingerprint, is_null_or_empty
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import filter_not_null
from tillhouse.sources.tables import load_table


def group_variants(products: DataFrame, max_sharers: int = 20) -> DataFrame:
    """Group listings into connected components linked by shared titles or images.

    A title or image shared by more than ``max_sharers`` listings is treated as a placeholder and
    ignored.
    """
    # Hash to avoid shuffling long titles. The column name stops a title matching an equal image URL.
    link_keys = [
        F.when(~is_null_or_empty(name), fingerprint(F.lit(name), F.col(name)))
        for name in ("title", "imgurl")
    ]
    links = filter_not_null(products, "asin").select(
        "asin", F.explode(F.array(*link_keys))
    )
    groups = find_connected_components(links.toDF("member", "link"), max_sharers)
    return groups.toDF("asin", "group_id", "group_size")


def cluster_visitors(events: DataFrame, max_sharers: int = 10) -> DataFrame:
    """Cluster guest and account ids into connected components linked by shared IP addresses.

    An address shared by more than ``max_sharers`` users is treated as a proxy and ignored.
    """
    ip_address = F.when(~F.col("ip_address").isin("", "unknown"), F.col("ip_address"))
    links = events.filter(F.col("user_id") != "").select("user_id", ip_address)
    clusters = find_connected_components(links.toDF("member", "link"), max_sharers)
    return clusters.toDF("user_id", "cluster_id", "cluster_size")


def product_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every product in the stored catalog to a variant group."""
    return group_variants(load_table(spark, data_dir, "products"))


def visitor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every user in the event history to a household cluster."""
    return cluster_visitors(load_table(spark, data_dir, "user_events"))
