"""Gold table of events enriched with product and user attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import null_as_false
from tillhouse.operators.joins import skew_join
from tillhouse.plans.catalog.facts import category_names, product_facts
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_tables, overwrite_table


def enrich_events(
    events: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    users: DataFrame,
    output: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Write exactly one row per event, enriched with price, category and registration status."""
    # Join category names to products first, so the events go through two joins instead of three.
    catalog = skew_join(
        product_facts(products), category_names(categories), ["category_id"], "left"
    )
    catalog = materialize(catalog.withColumn("known_product", F.lit(True)))
    registered_users = users.select(F.col("id").cast("string"), F.lit(True)).toDF(
        "user_id", "registered"
    )

    events_with_products = skew_join(events, catalog, ["product_id"], "left")
    enriched = skew_join(
        events_with_products, registered_users, ["user_id"], "left"
    ).select(
        *events.columns,
        null_as_false("known_product").alias("known_product"),
        "price",
        "category_id",
        "category",
        null_as_false("registered").alias("registered"),
    )
    return overwrite_table(enriched, output, table_format=table_format)


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the event history with product, category and registration attributes."""
    tables = load_tables(
        spark, data_dir, "user_events", "products", "categories", "users"
    )
    return enrich_events(
        *tables, f"{create_scratch_folder(spark, 'gold')}/enriched_events"
    )
