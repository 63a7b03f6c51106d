"""Catalog upserts, change detection and drift metrics for new product exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import finite_or_null, first_matching_label
from tillhouse.operators.joins import skew_join
from tillhouse.operators.quantiles import compute_ks_distance
from tillhouse.operators.reshape import unpivot_non_null
from tillhouse.plans.catalog.exports import parse_product_records
from tillhouse.plans.catalog.facts import product_facts
from tillhouse.schemas import PRODUCTS_SCHEMA
from tillhouse.sources.csv_files import parse_records, read_csv_records
from tillhouse.sources.scratch import cached, create_scratch_folder
from tillhouse.sources.tables import (
    initialize_if_absent,
    load_table,
    open_table,
    overwrite_table,
)

DRIFT_COLUMNS = ("stars", "reviews", "price", "listprice", "boughtinlastmonth")


def merge_product_export(
    spark: SparkSession,
    products_csv: str,
    catalog: str,
    rejects: str,
    initial: DataFrame | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Upsert a CSV export into the catalog. Files are applied in filename order."""
    records = parse_records(
        read_csv_records(spark, products_csv, PRODUCTS_SCHEMA.names), PRODUCTS_SCHEMA
    )
    return upsert_catalog(records, catalog, rejects, initial, table_format)


def upsert_catalog(
    records: DataFrame,
    catalog: str,
    rejects: str,
    initial: DataFrame | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Upsert parsed export records into the catalog by product id and return the catalog.

    A product's last valid record replaces all its existing rows. Products missing from the export
    are retained. The catalog is replaced atomically, so an interrupted upsert is safe to retry.
    ``initial`` seeds the catalog if it does not exist yet.
    """
    table = open_table(records.sparkSession, catalog, PRODUCTS_SCHEMA, table_format)
    initialize_if_absent(table, initial)

    reject_reason = F.coalesce("problem", F.when(F.col("asin").isNull(), "missing_id"))
    with cached(records.withColumn("problem", reject_reason)) as checked_records:
        overwrite_table(
            checked_records.filter(F.col("problem").isNotNull()),
            rejects,
            (),
            table_format,
        )
        attributes = F.struct(
            *(name for name in PRODUCTS_SCHEMA.names if name != "asin")
        )
        by_product = checked_records.filter(F.col("problem").isNull()).groupBy("asin")
        latest_records = by_product.agg(
            F.max_by(attributes, "record_no").alias("row")
        ).select("asin", "row.*")

        def upsert(existing: DataFrame) -> DataFrame:
            return skew_join(
                existing, latest_records, ["asin"], "left_anti"
            ).unionByName(latest_records)

        table.rewrite(upsert)
    return table.read()


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the products added, removed, repriced or recategorized between two catalogs."""

    def prepare_snapshot(products: DataFrame, version: str) -> DataFrame:
        facts = product_facts(products).toDF(
            "asin", f"{version}_price", f"{version}_category_id"
        )
        return facts.withColumn(f"in_{version}", F.lit(True))

    price_changed = ~F.col("old_price").eqNullSafe(F.col("new_price"))
    category_changed = ~F.col("old_category_id").eqNullSafe(F.col("new_category_id"))
    change_type = first_matching_label(
        added=F.col("in_old").isNull(),
        removed=F.col("in_new").isNull(),
        repriced_and_moved=price_changed & category_changed,
        repriced=price_changed,
        moved=category_changed,
    )
    diff = (
        prepare_snapshot(old, "old")
        .join(prepare_snapshot(new, "new"), "asin", "full")
        .withColumn("change", change_type)
    )
    return diff.filter(F.col("change").isNotNull()).select(
        "asin", "change", "old_price", "new_price", "old_category_id", "new_category_id"
    )


def measure_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute each numeric column's Kolmogorov-Smirnov distance (0 to 1) between two catalogs.

    Only finite values are compared.
    """
    numeric_columns = {name: finite_or_null(name) for name in DRIFT_COLUMNS}
    drift = compute_ks_distance(
        unpivot_non_null(old, numeric_columns),
        unpivot_non_null(new, numeric_columns),
        ["column_name"],
        "value",
    )
    column_names = F.explode(F.lit(list(DRIFT_COLUMNS))).alias("column_name")
    all_columns = old.sparkSession.range(1, numPartitions=1).select(column_names)
    return all_columns.join(drift, "column_name", "left").fillna(
        0, ["old_count", "new_count"]
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest export into a copy of the stored catalog and return the result."""
    work_dir = create_scratch_folder(spark, "catalog")
    records = parse_product_records(spark, data_dir)
    products = load_table(spark, data_dir, "products")
    return upsert_catalog(
        records, f"{work_dir}/products", f"{work_dir}/rejects", initial=products
    )


def catalog_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that differ between the stored catalog and the latest export."""
    return list_changes(
        load_table(spark, data_dir, "products"), parse_product_records(spark, data_dir)
    )


def catalog_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric column's drift between the stored catalog and the latest export."""
    baseline = load_table(spark, data_dir, "products")
    return measure_drift(baseline, parse_product_records(spark, data_dir))
