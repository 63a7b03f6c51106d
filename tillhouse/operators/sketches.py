"""Approximate column profiles computed in a single scan with fixed memory per column."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from tillhouse.functions.values import finite_or_null, named
from tillhouse.operators.profile import get_fields_of_type
from tillhouse.operators.reshape import aggregate_per_column

# A sketch has 2**14 registers: 16 KiB at most, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch."""
    # Hash the values first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_LG_CONFIG_K
    )


def estimate_cardinalities(rows: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each string column."""
    return aggregate_per_column(
        rows,
        get_fields_of_type(rows, StringType),
        lambda field: {
            "value_count": F.count(named(field.name)),
            "distinct_estimate": F.hll_sketch_estimate(
                distinct_sketch(named(field.name))
            ),
        },
    )


def estimate_quantiles(
    rows: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 99),
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate percentiles of each numeric column's finite values, to within ``rank_error``."""
    quantiles = [percent / 100 for percent in percents]

    def build_aggregates(field: StructField) -> dict[str, Column]:
        value = finite_or_null(named(field.name))
        return {
            "value_count": F.count(value),
            "estimates": F.percentile_approx(
                value, quantiles, math.ceil(1 / rank_error)
            ),
        }

    summaries = aggregate_per_column(
        rows, get_fields_of_type(rows, NumericType), build_aggregates
    )
    exploded = summaries.select(
        "*", F.posexplode(F.lit(list(percents))).alias("index", "percent")
    )
    return exploded.select(
        "column_name",
        "percent",
        "value_count",
        F.get("estimates", "index").alias("estimate"),
    )


def estimate_frequent_values(
    rows: DataFrame, columns: Sequence[str], share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return all values with relative frequency >= ``share``, and none below ``share - error``.

    Frequency estimates are off by at most ``error`` times the column's non-null count.
    """
    # The sketch's error is at most 3.5 / max_tracked; this keeps it under half the allowed error.
    max_tracked = math.ceil(10 / error)
    threshold = share - error / 2
    # Upper bound on the number of values that can reach the threshold, plus one for null.
    max_items = math.ceil(1 / (share - error)) + 1

    summaries = aggregate_per_column(
        rows,
        [rows.schema[name] for name in columns],
        lambda field: {
            "value_count": F.count(named(field.name)),
            "leaders": F.call_function(
                "approx_top_k",
                named(field.name).cast("string"),
                F.lit(max_items),
                F.lit(max_tracked),
            ),
        },
    )
    top_values = summaries.select(
        "column_name",
        F.inline("leaders").alias("value", "frequency_estimate"),
        "value_count",
    )
    is_frequent = F.col("frequency_estimate") >= threshold * F.col("value_count")
    return top_values.filter(F.col("value").isNotNull() & is_frequent)
