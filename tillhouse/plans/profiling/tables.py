"""Data profiling reports for the standard data lake tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import profile, sketches
from tillhouse.operators.correlation import correlate_columns
from tillhouse.operators.reshape import union_table_reports, union_all
from tillhouse.sources.tables import load_table, load_tables

_ALL_TABLES = ("products", "categories", "user_events")
_LARGE_TABLES = ("products", "user_events")

# Table pairs that are expected to join, with a column name hint for finding the join key.
_EXPECTED_JOINS = (
    ("products", "categories", "cat"),
    ("user_events", "products", "product"),
)


def _load_tables_by_name(
    spark: SparkSession, data_dir: str, names: tuple[str, ...]
) -> dict[str, DataFrame]:
    return {name: load_table(spark, data_dir, name) for name in names}


def table_shape_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, columns, data types and logical size of the catalog and event tables."""
    return union_table_reports(
        _load_tables_by_name(spark, data_dir, _ALL_TABLES), profile.measure_columns
    ).drop("missing_count")


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and percentage of missing values for each column that has any."""
    return union_table_reports(
        _load_tables_by_name(spark, data_dir, _ALL_TABLES), profile.count_missing
    )


def missing_cell_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of missing cells in each table."""
    return union_table_reports(
        _load_tables_by_name(spark, data_dir, _ALL_TABLES), profile.count_missing_cells
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each table."""
    return union_table_reports(
        _load_tables_by_name(spark, data_dir, _ALL_TABLES), profile.count_duplicates
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of the numeric product columns."""
    return profile.describe_numbers(load_table(spark, data_dir, "products"))


def categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for the string columns of products and events."""
    return union_table_reports(
        _load_tables_by_name(spark, data_dir, _LARGE_TABLES),
        profile.count_distinct_values,
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values in the string columns of products and events."""
    return union_table_reports(
        _load_tables_by_name(spark, data_dir, _LARGE_TABLES), profile.list_top_values
    )


def link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate join keys between the tables and measure their value overlap."""
    return union_all(
        profile.find_links(*load_tables(spark, data_dir, left, right), hint).select(
            F.lit(left).alias("left_table"),
            "left_column",
            F.lit(right).alias("right_table"),
            "right_column",
            "left_distinct",
            "matched_distinct",
            "containment",
        )
        for left, right, hint in _EXPECTED_JOINS
    )


def dataset_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the catalog's volume, variety and proportion of missing cells in one row."""
    catalog_tables = load_tables(spark, data_dir, "products", "categories")
    scorecard = profile.score_dataset(*map(profile.measure_columns, catalog_tables))
    return scorecard.withColumnRenamed("row_count", "product_rows")


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of the numeric product columns."""
    return sketches.estimate_quantiles(load_table(spark, data_dir, "products"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for the string columns of products and events."""
    return union_table_reports(
        _load_tables_by_name(spark, data_dir, _LARGE_TABLES),
        sketches.estimate_cardinalities,
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products, users and IP addresses each account for at least 0.5% of events."""
    events = load_table(spark, data_dir, "user_events")
    return sketches.estimate_frequent_values(
        events, ["product_id", "user_id", "ip_address"]
    )


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between product rating, review count, prices and demand."""
    columns = ("stars", "reviews", "price", "listprice", "boughtinlastmonth")
    return correlate_columns(load_table(spark, data_dir, "products"), columns)
