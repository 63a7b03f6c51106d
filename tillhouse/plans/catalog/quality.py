"""Row-level data quality rules for the catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import (
    null_as_false,
    is_null_or_empty,
    positive_or_null,
    trim_to_null,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.reshape import build_struct
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import load_tables, overwrite_table


def _rule_violations() -> dict[str, Column]:
    return {
        "missing_id": is_null_or_empty("asin"),
        "repeated_id": F.col("_rows_with_id").isNotNull(),
        "blank_title": trim_to_null("title").isNull(),
        "bad_stars": ~null_as_false(F.col("stars").between(0, 5)),
        "bad_count": ~null_as_false(
            (F.col("reviews") >= 0) & (F.col("boughtinlastmonth") >= 0)
        ),
        "no_price": positive_or_null("price").isNull(),
        "unknown_category": F.col("_category_rows").isNull(),
    }


def with_rule_violations(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that each product row fails."""
    id_counts = products.groupBy("asin").agg(F.count("*").alias("_rows_with_id"))
    category_counts = (
        categories.groupBy("id").count().toDF("category_id", "_category_rows")
    )
    joined = skew_join(
        products, id_counts.filter(F.col("_rows_with_id") > 1), ["asin"], "left"
    )
    joined = skew_join(joined, category_counts, ["category_id"], "left")
    violations = F.array(
        *(F.when(condition, rule) for rule, condition in _rule_violations().items())
    )
    return joined.select(
        *products.columns, F.array_compact(violations).alias("broken_rules")
    )


def check_catalog(
    products: DataFrame, categories: DataFrame, quarantine: str
) -> DataFrame:
    """Write the failing rows to ``quarantine``, and count them per rule and overall (``any``)."""
    has_violations = F.size("broken_rules") > 0
    failed_rows = overwrite_table(
        with_rule_violations(products, categories).filter(has_violations), quarantine
    )
    conditions = {
        rule: F.array_contains("broken_rules", rule) for rule in _rule_violations()
    } | {"any": has_violations}
    total_rows = F.lit(products.count()).cast("bigint")
    counts = [
        build_struct(
            rule=F.lit(rule), failed_rows=F.count_if(condition), total_rows=total_rows
        )
        for rule, condition in conditions.items()
    ]
    return failed_rows.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def catalog_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the stored catalog that fail each data quality rule."""
    quarantine_path = f"{create_scratch_folder(spark, 'catalog')}/quarantine"
    return check_catalog(
        *load_tables(spark, data_dir, "products", "categories"), quarantine_path
    )
