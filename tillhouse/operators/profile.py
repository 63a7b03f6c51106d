"""Exact profiles of any table. A value is missing if it is null or NaN."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from tillhouse.functions.values import fingerprint, finite_or_null, named, nan_as_null
from tillhouse.operators.ordering import top_k
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.reshape import (
    unpivot_non_null,
    create_empty_df,
    aggregate_per_column,
    build_struct,
    union_all,
)

MEBIBYTE = 1024**2
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# How many string columns are examined, and how many values are listed for a column with at most
# FEW_VALUES distinct ones and for any other.
STRING_COLUMNS = 5
LOW_CARDINALITY_THRESHOLD = 10
LOW_CARDINALITY_TOP_K = 5
HIGH_CARDINALITY_TOP_K = 3


def get_fields_of_type(rows: DataFrame, kind: type[DataType]) -> list[StructField]:
    """The table's fields of one kind of type, in table order."""
    return [field for field in rows.schema if isinstance(field.dataType, kind)]


def measure_columns(rows: DataFrame) -> DataFrame:
    """Each column's position, type, missing values and logical size, with the table's shape.

    The logical size is the length of text and bytes, 1 per boolean, 0 per null and 8 otherwise.
    """
    sizes = {field.name: _logical_bytes(field) for field in rows.schema}
    table_bytes = F.aggregate(
        F.array(*sizes.values()), F.lit(0).cast("bigint"), lambda a, b: a + b
    )

    def measures(field: StructField) -> dict[str, Column]:
        return {
            "position": F.lit(rows.columns.index(field.name) + 1),
            "data_type": F.lit(field.dataType.simpleString()),
            "row_count": F.count("*"),
            "column_count": F.lit(len(sizes)),
            "missing_count": F.count("*") - F.count(nan_as_null(field)),
            "column_bytes": sizes[field.name],
            "table_mib": table_bytes / MEBIBYTE,
        }

    return aggregate_per_column(rows, rows.schema.fields, measures)


def count_missing(rows: DataFrame) -> DataFrame:
    """The columns that have missing values, with their count and percentage of the rows."""
    gaps = measure_columns(rows).filter(F.col("missing_count") > 0)
    share = _percentage(F.col("missing_count"), F.col("row_count"))
    return gaps.select("column_name", "missing_count", share.alias("missing_pct"))


def count_missing_cells(rows: DataFrame) -> DataFrame:
    """One row: the table's cells, its missing cells and their percentage."""
    return measure_columns(rows).agg(
        F.sum("row_count").alias("cells"),
        F.sum("missing_count").alias("missing_cells"),
        _percentage(F.sum("missing_count"), F.sum("row_count")).alias("missing_pct"),
    )


def count_duplicates(rows: DataFrame) -> DataFrame:
    """One row: the table's rows, and how many of them repeat another in every column.

    Rows are compared by fingerprint, so the shuffle is equally small however wide they are.
    """
    prints = rows.select(
        fingerprint(*map(nan_as_null, rows.schema)).alias("row")
    ).select("row.*")
    total = F.zeroifnull(F.sum("count"))
    copies = prints.groupBy(*prints.columns).count()
    return copies.agg(
        total.alias("row_count"), (total - F.count("*")).alias("duplicate_rows")
    )


def describe_numbers(rows: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of each numeric column.

    Only finite values count.
    """
    fields = get_fields_of_type(rows, NumericType)
    numbers = {field.name: finite_or_null(named(field.name)) for field in fields}

    def measures(field: StructField) -> dict[str, Column]:
        value = finite_or_null(named(field.name))
        return {
            "value_count": F.count(value),
            "mean": F.avg(value),
            "stddev": F.stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    quartiles = exact_quantiles(
        unpivot_non_null(rows, numbers), ["column_name"], "value", QUARTILES
    )
    described = aggregate_per_column(rows, fields, measures).join(
        quartiles, "column_name", "left"
    )
    return described.select(
        "column_name",
        "value_count",
        "mean",
        "stddev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def count_distinct_values(
    rows: DataFrame, max_columns: int = STRING_COLUMNS
) -> DataFrame:
    """The exact number of distinct values in each of the first string columns."""
    fields = get_fields_of_type(rows, StringType)[:max_columns]
    return _count_distinct_values(_frequencies(rows, fields), fields)


def list_top_values(rows: DataFrame, max_columns: int = STRING_COLUMNS) -> DataFrame:
    """The most frequent values of the first string columns: five if there are few, else three."""
    frequencies = _frequencies(rows, get_fields_of_type(rows, StringType)[:max_columns])
    return _collect_top_values(frequencies).select(
        "column_name", F.inline("top_values")
    )


def describe_strings(rows: DataFrame) -> DataFrame:
    """Both ``distinct_count`` and ``top_values`` of every string column, from one shuffle."""
    fields = get_fields_of_type(rows, StringType)
    frequencies = _frequencies(rows, fields)
    # Looking at the frequency keeps it from being pruned, so that the two sides share their
    # shuffle.
    counts = _count_distinct_values(frequencies.filter(F.col("frequency") > 0), fields)
    return counts.join(_collect_top_values(frequencies), "column_name", "full")


def find_links(left: DataFrame, right: DataFrame, hint: str) -> DataFrame:
    """Measure how well likely join columns of ``left`` are contained in columns of ``right``.

    A left column is likely if the right table has one of the same name, or if its name contains the
    hint. It is compared with every right column of its kind, whole number or text.
    """
    pairs = [
        (candidate.name, target.name)
        for kind in (IntegralType, StringType)
        for candidate in get_fields_of_type(left, kind)
        if candidate.name in right.columns or hint.lower() in candidate.name.lower()
        for target in get_fields_of_type(right, kind)
    ]
    if not pairs:
        return create_empty_df(
            left.sparkSession,
            "left_column string, right_column string, left_distinct bigint,"
            " matched_distinct bigint, containment double",
        )

    sources = {f"left {name}": named(name).cast("string") for name, _ in pairs}
    targets = {f"right {name}": named(name).cast("string") for _, name in pairs}
    # One row per distinct value, with a flag for each column in which it occurs.
    flags = (
        F.bool_or(F.col("column_name") == name).alias(name)
        for name in sources | targets
    )
    values = (
        unpivot_non_null(left, sources)
        .unionByName(unpivot_non_null(right, targets))
        .groupBy("value")
        .agg(*flags)
    )

    def link(source: str, target: str) -> Column:
        distinct = F.count_if(named(f"left {source}"))
        matched = F.count_if(named(f"left {source}") & named(f"right {target}"))
        return build_struct(
            left_column=F.lit(source),
            right_column=F.lit(target),
            left_distinct=distinct,
            matched_distinct=matched,
            containment=F.try_divide(matched, distinct),
        )

    links = F.array(*(link(source, target) for source, target in pairs))
    return values.agg(links.alias("links")).select(F.inline("links"))


def score_dataset(primary: DataFrame, *others: DataFrame) -> DataFrame:
    """One row: size and distinct types of all tables, rows and missing cells of the primary one.

    Each table is given as its ``measure_columns``.
    """
    columns = union_all(
        measured.withColumn("is_primary", F.lit(index == 0))
        for index, measured in enumerate((primary, *others))
    )
    row_count = F.when(F.col("is_primary"), F.col("row_count"))
    missing = F.sum(F.when(F.col("is_primary"), F.col("missing_count")))
    return columns.agg(
        (F.sum("column_bytes") / MEBIBYTE).alias("size_mib"),
        F.max(row_count).alias("row_count"),
        F.size(F.collect_set("data_type")).alias("type_count"),
        missing.alias("missing_cells"),
        _percentage(missing, F.sum(row_count)).alias("missing_pct"),
    )


def _logical_bytes(field: StructField) -> Column:
    value = named(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.zeroifnull(F.sum(F.octet_length(value)))
    return F.count(value) * (1 if isinstance(field.dataType, BooleanType) else 8)


def _percentage(part: Column, whole: Column) -> Column:
    return F.round(F.try_divide(part * 100.0, whole), 1)


def _frequencies(rows: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    values = unpivot_non_null(rows, {field.name: named(field.name) for field in fields})
    return values.groupBy("column_name", "value").agg(F.count("*").alias("frequency"))


def _count_distinct_values(
    frequencies: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    return aggregate_per_column(
        frequencies,
        fields,
        lambda field: {
            "distinct_count": F.count_if(F.col("column_name") == field.name)
        },
    )


def _collect_top_values(frequencies: DataFrame) -> DataFrame:
    # One place beyond FEW_VALUES tells whether a column has many, without counting them all.
    leaders = top_k(
        frequencies,
        ["column_name"],
        [F.desc("frequency"), "value"],
        LOW_CARDINALITY_THRESHOLD + 1,
    )
    entries = F.sort_array(F.collect_list(F.struct("rank", "value", "frequency")))
    listed = F.when(
        F.count("*") <= LOW_CARDINALITY_THRESHOLD, LOW_CARDINALITY_TOP_K
    ).otherwise(HIGH_CARDINALITY_TOP_K)
    return leaders.groupBy("column_name").agg(
        F.slice(entries, 1, listed).alias("top_values")
    )
