"""SCD Type 2 history of product prices and categories, which dimension overwrites would lose."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.plans.catalog.changes import list_changes
from tillhouse.plans.catalog.exports import parse_product_records
from tillhouse.sources.batch_table import BatchTable
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import load_table

_CHANGES_SCHEMA = (
    "asin string, price double, category_id bigint, change string, valid_from int"
)


def record_edition(products: DataFrame, change_log: str, edition: int) -> DataFrame:
    """Log the changes in catalog snapshot number ``edition`` and return all product versions.

    A version is valid from edition ``valid_from`` (inclusive) to ``valid_until`` (exclusive), which
    is null for current versions. Only changes are stored, and recording an edition is idempotent.
    """
    log_table = BatchTable(products.sparkSession, change_log, _CHANGES_SCHEMA)
    current_versions = _build_scd2_versions(log_table.read()).filter(
        F.col("valid_until").isNull()
    )
    changes = list_changes(current_versions, products).select(
        "asin", "new_price", "new_category_id", "change", F.lit(edition)
    )
    log_table.append(changes.toDF(*log_table.schema.names), edition)
    return _build_scd2_versions(log_table.read())


def _build_scd2_versions(changes: DataFrame) -> DataFrame:
    # A product has at most one change per edition.
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("asin").orderBy("valid_from")
    )
    return changes.withColumn("valid_until", next_valid_from).filter(
        F.col("change") != "removed"
    )


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product history from the stored catalog (edition 1) and latest export (edition 2)."""
    change_log = create_scratch_folder(spark, "catalog-history")
    record_edition(load_table(spark, data_dir, "products"), change_log, 1)
    return record_edition(parse_product_records(spark, data_dir), change_log, 2)
