"""Gold reports on the catalog's categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import (
    clamp_non_negative,
    finite_or_null,
    positive_or_null,
)
from tillhouse.operators.joins import filter_not_null
from tillhouse.operators.ordering import top_k
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.plans.catalog.facts import category_names
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_table, load_tables, overwrite_table


def summarize_categories(
    products: DataFrame, categories: DataFrame, output: str
) -> DataFrame:
    """Write listing, price, discount, rating and revenue metrics per known category to ``output``.

    Exact duplicate rows count as one listing. Out-of-range prices and ratings are ignored.
    """
    listings = materialize(
        filter_not_null(products, "category_id")
        .distinct()
        .select(
            "category_id",
            "isbestseller",
            positive_or_null("price").alias("price"),
            finite_or_null("listprice").alias("listprice"),
            F.when(F.col("stars") <= 5, positive_or_null("stars")).alias("stars"),
            clamp_non_negative("boughtinlastmonth").alias("units"),
        )
    )
    price = F.col("price")
    list_price = F.col("listprice")
    metrics = listings.groupBy("category_id").agg(
        F.count("*").alias("listings"),
        F.count_if("isbestseller").alias("best_sellers"),
        F.avg(F.when(list_price > price, 1 - F.try_divide(price, list_price))).alias(
            "discount"
        ),
        F.avg("stars").alias("mean_stars"),
        F.zeroifnull(F.sum(price * F.col("units"))).alias("monthly_revenue"),
    )
    medians = exact_quantiles(listings, ["category_id"], "price", {"median_price": 0.5})
    metrics_with_names = metrics.join(category_names(categories), "category_id")
    summary = metrics_with_names.join(medians, "category_id", "left").select(
        "category_id",
        "category",
        "listings",
        "best_sellers",
        "median_price",
        F.col("discount").alias("mean_discount"),
        "mean_stars",
        "monthly_revenue",
    )
    return overwrite_table(summary, output)


def rank_best_selling(products: DataFrame, count: int = 10) -> DataFrame:
    """Return each category's top ``count`` products by units sold, with their unit share."""
    product_sales = (
        filter_not_null(products, "asin", "category_id")
        .groupBy("category_id", "asin")
        .agg(
            F.max(clamp_non_negative("boughtinlastmonth")).alias("units"),
            F.max(clamp_non_negative("reviews")).alias("reviews"),
        )
        .filter(F.col("units") > 0)
    )
    totals = product_sales.groupBy("category_id").agg(
        F.sum("units").alias("category_units")
    )
    top_products = top_k(
        product_sales,
        ["category_id"],
        [F.desc("units"), F.desc("reviews"), "asin"],
        count,
    )
    unit_share = (F.col("units") / F.col("category_units")).alias("unit_share")
    return top_products.join(totals, "category_id").select(
        "category_id", "rank", "asin", "units", "reviews", unit_share
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold category summary from the stored catalog."""
    gold_path = f"{create_scratch_folder(spark, 'gold')}/category_summary"
    return summarize_categories(
        *load_tables(spark, data_dir, "products", "categories"), gold_path
    )


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each category."""
    return rank_best_selling(load_table(spark, data_dir, "products"))
