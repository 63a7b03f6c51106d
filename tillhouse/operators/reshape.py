"""Helpers for reshaping DataFrames between columns and rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.values import named
from tillhouse.schemas import as_schema


def build_struct(**fields: Column) -> Column:
    """Build a struct column using the keyword names as field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column with its fields. A null struct yields null in every field."""
    return df.select(
        *(f"{column}.*" if name == column else named(name) for name in df.columns)
    )


def union_table_reports(
    tables: Mapping[str, DataFrame], build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build a report for each table and union the results, with a leading ``table_name`` column."""
    return union_all(
        build_report(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def aggregate_per_column(
    df: DataFrame,
    fields: Sequence[StructField],
    build_metrics: Callable[[StructField], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per field with ``column_name`` and its aggregates, using a single scan."""
    if not fields:
        # Aggregate an all-null placeholder column so the empty result has the right schema.
        placeholder_df = df.withColumn("blank", F.lit(None).cast("string"))
        return aggregate_per_column(
            placeholder_df, [StructField("blank", StringType())], build_metrics
        ).limit(0)
    entries = [
        build_struct(column_name=F.lit(field.name), **build_metrics(field))
        for field in fields
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def unpivot_non_null(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Unpivot the given columns into (``column_name``, ``value``) rows, dropping null values."""
    columns = columns or {"blank": F.lit(None).cast("string")}
    selected_df = df.select(*(column.alias(name) for name, column in columns.items()))
    return selected_df.unpivot([], None, "column_name", "value").filter(
        F.col("value").isNotNull()
    )


def symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Emit each row twice: once unchanged and once with ``left_col`` and ``right_col`` swapped."""
    swapped = F.struct(
        F.col(right_col).alias(left_col), F.col(left_col).alias(right_col)
    )
    other_cols = [name for name in pairs.columns if name not in (left_col, right_col)]
    return pairs.select(
        F.inline(F.array(F.struct(left_col, right_col), swapped)), *other_cols
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_cols = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_schema(schema)
    )
    return spark.range(1).select(*null_cols).limit(0)
