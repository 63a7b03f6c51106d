"""Small, reproducible samples for development."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.sampling import DEFAULT_SEED, sample_rows
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import load_table, load_tables

PRODUCT_SAMPLE_ROWS = 100_000
EVENT_SAMPLE_ROWS = 1_000


def export_sample(
    products: DataFrame,
    categories: DataFrame,
    folder: str,
    size: int = PRODUCT_SAMPLE_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a product sample and all categories to ``folder`` as CSV, overwriting previous exports.

    Returns the product sample read back from CSV.
    """
    write_csv(sample_rows(products, size, seed), f"{folder}/products.csv")
    write_csv(categories, f"{folder}/categories.csv")
    return read_csv(products.sparkSession, f"{folder}/products.csv", products.schema)


def development_sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a development sample of the catalog to CSV and read it back."""
    output_dir = f"{create_scratch_folder(spark, 'development')}/sample"
    return export_sample(
        *load_tables(spark, data_dir, "products", "categories"), output_dir
    )


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 1,000 events."""
    return sample_rows(load_table(spark, data_dir, "user_events"), EVENT_SAMPLE_ROWS)
