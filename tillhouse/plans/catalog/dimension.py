"""Gold product dimension: products joined to their category names."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import first_matching_label
from tillhouse.operators.joins import skew_join
from tillhouse.plans.catalog.exports import restore_catalog_exports
from tillhouse.schemas import CATEGORIES_SCHEMA, PRODUCT_EXPORT_SCHEMA
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import load_table, load_tables, overwrite_table

logger = logging.getLogger(__name__)

# The product columns that the dimension needs besides the id.
_DIMENSION_COLUMNS = (
    "title",
    "price",
    "stars",
    "reviews",
    "category_id",
    "isBestSeller",
    "boughtInLastMonth",
)
_ROWS_REPORTED = 5


def project_products(
    products: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the dimension columns and ``extra_columns``, renaming ``asin`` to ``product_id``."""
    return products.select(
        F.col("asin").alias("product_id"), *_DIMENSION_COLUMNS, *extra_columns
    )


def rename_categories(categories: DataFrame) -> DataFrame:
    """Rename the category columns for the join with products."""
    return categories.withColumnsRenamed(
        {"id": "category_id", "category_name": "category"}
    )


def join_categories(
    products: DataFrame, categories: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Inner join products to categories. ``audit_join`` reports dropped rows and fan-out."""
    join_inputs = project_products(products, extra_columns), rename_categories(
        categories
    )
    return skew_join(*join_inputs, ["category_id"]).drop("category_id")


def build_dimension(
    spark: SparkSession,
    products_csv: str,
    categories_csv: str,
    output: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Build the product dimension from the two CSV exports, overwriting the table at ``output``.

    On any failure, such as an invalid header or a lost task, the existing table is left intact.
    """
    products = read_csv(spark, products_csv, PRODUCT_EXPORT_SCHEMA)
    categories = read_csv(spark, categories_csv, CATEGORIES_SCHEMA)
    logger.info("Product export:\n%s", products.schema.treeString())
    logger.info("Category export:\n%s", categories.schema.treeString())

    joined = join_categories(products, categories)
    dimension = overwrite_table(joined, output, table_format=table_format)
    preview = "\n".join(map(str, dimension.take(_ROWS_REPORTED)))
    logger.info(
        "Wrote the product dimension to %s. Its first rows:\n%s", output, preview
    )
    return dimension


def refresh_dimension(
    spark: SparkSession,
    products_csv: str,
    categories_csv: str,
    output: str,
    table_format: str = "parquet",
) -> str:
    """Run ``build_dimension`` and return the status, either ``replaced`` or ``failed``.

    On failure, the error is logged and readers still see the existing table.
    """
    try:
        build_dimension(spark, products_csv, categories_csv, output, table_format)
    except (PySparkException, Py4JJavaError, OSError) as error:
        logger.error("The refresh of %s failed: %s", output, error)
        return "failed"
    return "replaced"


def audit_join(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Report whether the category join drops, keeps or duplicates products, per category id."""
    join_keys = products.select("category_id", F.lit(True).alias("is_product")).union(
        categories.select("id", F.lit(False))
    )
    counts = join_keys.groupBy("category_id").agg(
        F.count_if("is_product").alias("product_rows"),
        F.count_if(~F.col("is_product")).alias("category_rows"),
    )
    is_null_key = F.col("category_id").isNull()
    product_rows = F.col("product_rows")
    category_rows = F.col("category_rows")
    return counts.withColumns(
        {
            "joined_rows": F.when(is_null_key, 0).otherwise(
                product_rows * category_rows
            ),
            "status": first_matching_label(
                null_key=is_null_key,
                unknown_category=category_rows == 0,
                unused=product_rows == 0,
                multiplied=category_rows > 1,
                ok=F.lit(True),
            ),
        }
    )


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the latest exports and return the written gold table."""
    gold_path = f"{create_scratch_folder(spark, 'gold')}/product_dimension"
    return build_dimension(spark, *restore_catalog_exports(spark, data_dir), gold_path)


def product_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the dimension columns from the stored catalog."""
    return project_products(load_table(spark, data_dir, "products"))


def category_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product dimension from the stored catalog without writing it."""
    return join_categories(*load_tables(spark, data_dir, "products", "categories"))


def dimension_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the category join for the stored catalog."""
    return audit_join(*load_tables(spark, data_dir, "products", "categories"))
