"""Ingestion of the catalog's CSV exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import CATEGORIES_SCHEMA, PRODUCT_EXPORT_SCHEMA, PRODUCTS_SCHEMA
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import (
    parse_records,
    read_csv,
    read_csv_checked,
    restore_csv_export,
)
from tillhouse.sources.scratch import cached, create_scratch_folder
from tillhouse.sources.tables import load_for_parsing, overwrite_table

_EXPORT_SCHEMAS = {
    "product_csv": PRODUCT_EXPORT_SCHEMA,
    "category_csv": CATEGORIES_SCHEMA,
}


def export_files(
    spark: SparkSession, data_dir: str, name: str, leading: int = 0
) -> str:
    """Restore an export from ``data_dir`` as CSV files and return their directory.

    Order is preserved only for the first ``leading`` records.
    """
    records = load_for_parsing(spark, data_dir, name)
    export_dir = create_scratch_folder(spark, "export")
    return restore_csv_export(
        records, _EXPORT_SCHEMAS[name].names, f"{export_dir}/{name}", leading
    )


def restore_catalog_exports(
    spark: SparkSession, data_dir: str, leading: int = 0
) -> list[str]:
    """Restore the product and category exports as CSV files and return their directories."""
    return run_concurrently(
        spark,
        *(
            partial(export_files, spark, data_dir, name, leading)
            for name in _EXPORT_SCHEMAS
        ),
    )


def parse_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product export directly from ``data_dir``, with record numbers and parse errors."""
    return parse_records(
        load_for_parsing(spark, data_dir, "product_csv"), PRODUCTS_SCHEMA
    )


def load_product_export(
    spark: SparkSession, products_csv: str, output: str, quarantine: str
) -> DataFrame:
    """Load a product export into a typed table, quarantining malformed records with their raw text.

    Returns the records from both tables, with a ``problem`` column that is null for valid records.
    """
    is_valid = F.col("problem").isNull()
    with cached(read_csv_checked(spark, products_csv, PRODUCTS_SCHEMA)) as records:
        valid_records = overwrite_table(
            records.filter(is_valid).select(*PRODUCTS_SCHEMA.names), output
        )
        malformed_records = overwrite_table(records.filter(~is_valid), quarantine)
    return valid_records.unionByName(
        malformed_records.drop("raw_record"), allowMissingColumns=True
    )


def product_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product export and return every record with its parse error, if any."""
    work_dir = create_scratch_folder(spark, "product-load")
    export_dir = export_files(spark, data_dir, "product_csv")
    return load_product_export(
        spark, export_dir, f"{work_dir}/products", f"{work_dir}/quarantine"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product export with schema inference.

    A single malformed value causes its whole column to be inferred as a string.
    """
    return read_csv(spark, export_files(spark, data_dir, "product_csv"))
