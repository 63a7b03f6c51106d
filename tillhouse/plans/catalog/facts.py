"""Product and category lookups, deduplicated by id to prevent join fan-out.

The stored catalog may contain conflicting rows for an id. A product resolves to its minimum valid
price and minimum category id, and a category to its lexicographically smallest name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import positive_or_null
from tillhouse.operators.joins import skew_join, filter_not_null


def product_facts(products: DataFrame) -> DataFrame:
    """Return one row per ``product_id`` with its ``price`` and ``category_id``, both nullable."""
    by_product = filter_not_null(products, "asin").groupBy(
        F.col("asin").alias("product_id")
    )
    return by_product.agg(
        F.min(positive_or_null("price")).alias("price"),
        F.min("category_id").alias("category_id"),
    )


def category_names(categories: DataFrame) -> DataFrame:
    """Return one row per ``category_id`` with its name as ``category``."""
    by_category = filter_not_null(categories, "id").groupBy(
        F.col("id").alias("category_id")
    )
    return by_category.agg(F.min("category_name").alias("category"))


def with_product_facts(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``price`` and ``category_id`` by ``product_id``; both are null for unmatched products."""
    return skew_join(df, product_facts(products), ["product_id"], "left")
