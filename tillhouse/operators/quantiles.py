"""Exact order statistics, computed without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import filter_not_null
from tillhouse.operators.ordering import running_totals


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key that has non-null values, with a column for each named quantile.

    Quantile q is linearly interpolated at position q * (n - 1) of the n sorted values.
    """
    counts = (
        filter_not_null(df, value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    cumulative_counts = running_totals(
        counts, keys, [value_col], {"_reached": F.col("_copies")}
    )

    def get_value_at(position: Column) -> Column:
        return F.min(
            F.when(F.col("_reached") > position, F.col(value_col).cast("double"))
        )

    def compute_quantile(q: float) -> Column:
        position = (F.col("_reached_total") - 1) * q
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative_counts.groupBy(*keys).agg(
        *(compute_quantile(q).alias(name) for name, q in quantiles.items())
    )


def compute_ks_distance(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the exact Kolmogorov-Smirnov distance per key, with each sample's count and mean."""
    is_new = F.col("_is_new")
    combined_df = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True))
    )
    counts = (
        filter_not_null(combined_df, value_col)
        .groupBy(*keys, value_col)
        .agg(F.count_if(~is_new).alias("old"), F.count_if(is_new).alias("new"))
    )
    sides = ("old", "new")
    cumulative_counts = running_totals(
        counts, keys, [value_col], {f"{s}_reached": F.col(s) for s in sides}
    )
    old_cdf, new_cdf = (
        F.try_divide(f"{s}_reached", f"{s}_reached_total") for s in sides
    )
    return cumulative_counts.groupBy(*keys).agg(
        *(F.sum(side).alias(f"{side}_count") for side in sides),
        *(
            F.try_divide(F.sum(F.col(value_col) * F.col(side)), F.sum(side)).alias(
                f"{side}_mean"
            )
            for side in sides
        ),
        F.max(F.abs(old_cdf - new_cdf)).alias("distance"),
    )
