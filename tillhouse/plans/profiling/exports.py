"""Profile and preview the catalog's raw CSV exports before downstream processing."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.values import named
from tillhouse.operators import profile
from tillhouse.operators.ordering import first_rows
from tillhouse.operators.reshape import union_table_reports, union_all
from tillhouse.operators.type_inference import (
    SPARK_TYPES,
    infer_schema,
    infer_types,
    parse_as,
)
from tillhouse.plans.catalog.exports import restore_catalog_exports
from tillhouse.plans.profiling.samples import export_sample
from tillhouse.schemas import CATEGORIES_SCHEMA, PRODUCT_EXPORT_SCHEMA
from tillhouse.session import run_concurrently
from tillhouse.sources import csv_files
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_tables, overwrite_table

_SCHEMAS = {"products": PRODUCT_EXPORT_SCHEMA, "categories": CATEGORIES_SCHEMA}
_PREVIEW_ROWS = {"products": 5, "categories": 10}
_JOIN_KEY_HINT = "cat"


def profile_folder(spark: SparkSession, folder: str, infer: bool = False) -> DataFrame:
    """Profile ``products.csv`` and ``categories.csv`` in a folder, and write the results there."""
    export_paths = f"{folder}/products.csv", f"{folder}/categories.csv"
    return profile_exports(spark, *export_paths, folder, infer)


def profile_exports(
    spark: SparkSession,
    products_csv: str,
    categories_csv: str,
    output: str,
    infer: bool = False,
) -> DataFrame:
    """Profile both exports and return the report with one row per column.

    Writes the columns, sizes, first_rows, links, top_values and scorecard tables to
    ``<output>/reports``, and a development sample to ``<output>/sample``. Each CSV is parsed once;
    every report then reads only the columns it needs from a columnar copy. With ``infer``, schemas
    are inferred from the files instead of using the declared ones.
    """

    def read_export(path: str, schema: StructType) -> DataFrame:
        read_schema = None if infer else schema
        null_values = csv_files.MISSING_MARKERS
        return materialize(
            csv_files.read_csv(spark, path, read_schema, null_values, place="_place")
        )

    read_tasks = partial(read_export, products_csv, PRODUCT_EXPORT_SCHEMA), partial(
        read_export, categories_csv, CATEGORIES_SCHEMA
    )
    tables_with_position = dict(zip(_SCHEMAS, run_concurrently(spark, *read_tasks)))
    tables = {name: df.drop("_place") for name, df in tables_with_position.items()}

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return overwrite_table(df, f"{output}/reports/{name}")

    column_stats, duplicate_counts, string_stats, numeric_stats, *_ = run_concurrently(
        spark,
        lambda: materialize(union_table_reports(tables, profile.measure_columns)),
        lambda: materialize(union_table_reports(tables, profile.count_duplicates)),
        lambda: materialize(union_table_reports(tables, profile.describe_strings)),
        lambda: materialize(union_table_reports(tables, profile.describe_numbers)),
        lambda: write_report(
            "first_rows", _preview_tables(tables_with_position, "_place")
        ),
        lambda: write_report(
            "links", profile.find_links(*tables.values(), _JOIN_KEY_HINT)
        ),
        lambda: export_sample(*tables.values(), f"{output}/sample"),
    )

    join_keys = ["table_name", "column_name"]
    table_sizes = column_stats.filter("position = 1").select(
        "table_name", "row_count", "column_count", "table_mib"
    )
    stats_by_table = [
        column_stats.filter(F.col("table_name") == name) for name in tables
    ]
    column_profile = (
        column_stats.select(*join_keys, "data_type", "row_count", "missing_count")
        .join(duplicate_counts.drop("row_count"), "table_name")
        .join(string_stats.drop("top_values"), join_keys, "left")
        .join(numeric_stats.drop("value_count"), join_keys, "left")
    )
    column_report, *_ = run_concurrently(
        spark,
        lambda: write_report("columns", column_profile),
        lambda: write_report("sizes", table_sizes),
        lambda: write_report(
            "top_values", string_stats.select(*join_keys, F.inline("top_values"))
        ),
        lambda: write_report("scorecard", profile.score_dataset(*stats_by_table)),
    )
    return column_report


def profile_unknown_export(spark: SparkSession, export: str) -> DataFrame:
    """Profile any CSV export with a header using inferred types, returning one row per column.

    String columns report their distinct count and top value frequency. Numeric columns report
    mean, standard deviation, min, max and quartiles. The CSV is parsed once.
    """
    raw_df = materialize(
        csv_files.read_csv_text(spark, export, csv_files.MISSING_MARKERS)
    )
    typed_df = raw_df.select(
        *(
            parse_as(named(field.name), field.dataType).alias(field.name)
            for field in infer_schema(raw_df)
        )
    )
    type_names = {
        data_type.simpleString(): name for name, data_type in SPARK_TYPES.items()
    }
    column_stats = profile.measure_columns(typed_df).replace(
        type_names, subset=["data_type"]
    )
    string_stats = profile.describe_strings(typed_df).select(
        "column_name",
        "distinct_count",
        F.zeroifnull(F.get("top_values", 0)["frequency"]).alias("top_count"),
    )
    return (
        column_stats.select("column_name", "data_type", "row_count", "missing_count")
        .withColumnRenamed("data_type", "inferred_type")
        .join(string_stats, "column_name", "left")
        .join(
            profile.describe_numbers(typed_df).drop("value_count"),
            "column_name",
            "left",
        )
    )


def preview_exports(
    product_records: DataFrame, category_records: DataFrame
) -> DataFrame:
    """Return the first records of two exports stored as tables, with their fields as strings."""
    previews = {
        name: csv_files.parse_records(
            csv_files.drop_blank_records(records)
            .orderBy("record_no")
            .limit(_PREVIEW_ROWS[name]),
            csv_files.to_string_schema(_SCHEMAS[name]),
        ).drop("raw_record", "problem")
        for name, records in {
            "products": product_records,
            "categories": category_records,
        }.items()
    }
    return _preview_tables(previews, "record_no")


def infer_export_types(
    spark: SparkSession, products_csv: str, categories_csv: str
) -> DataFrame:
    """Infer the type of each column in both exports from all of its values."""
    paths = {"products": products_csv, "categories": categories_csv}
    raw_tables = {
        name: csv_files.read_csv_text(spark, path) for name, path in paths.items()
    }
    return union_table_reports(raw_tables, infer_types)


def _preview_tables(tables: dict[str, DataFrame], order_by: str) -> DataFrame:
    def to_string_array(df: DataFrame) -> Column:
        return F.array(
            *(named(name).cast("string") for name in df.columns if name != order_by)
        )

    return union_all(
        first_rows(df, _PREVIEW_ROWS[name], [order_by]).select(
            F.lit(name).alias("table_name"),
            "position",
            to_string_array(df).alias("fields"),
        )
        for name, df in tables.items()
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the latest exports, returning one row per column."""
    export_paths = restore_catalog_exports(
        spark, data_dir, leading=max(_PREVIEW_ROWS.values())
    )
    return profile_exports(
        spark, *export_paths, create_scratch_folder(spark, "profile")
    )


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five products and ten categories from the latest exports."""
    return preview_exports(*load_tables(spark, data_dir, "product_csv", "category_csv"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the latest exports."""
    return infer_export_types(spark, *restore_catalog_exports(spark, data_dir))
