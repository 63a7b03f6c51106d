"""Content-based recommendations using title similarity, which also cover cold-start products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import words
from tillhouse.operators.joins import filter_not_null
from tillhouse.operators.set_similarity import find_most_similar_sets
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import load_table


def match_titles(
    products: DataFrame, count: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Find each product's closest matches within its category by title token similarity."""
    tokenized_products = (
        filter_not_null(products, "asin")
        .groupBy("asin")
        .agg(
            F.min("category_id").alias("category_id"),
            words(F.min("title")).alias("words"),
        )
    )
    title_tokens = filter_not_null(
        materialize(tokenized_products), "category_id", "words"
    ).toDF("id", "block", "tokens")
    return find_most_similar_sets(title_tokens, count, threshold).toDF(
        "asin", "rank", "similar_asin", "similarity"
    )


def similar_title_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five products with similar titles for each product in the catalog."""
    return match_titles(load_table(spark, data_dir, "products"))
