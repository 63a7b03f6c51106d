"""Exact Pearson and Spearman correlations, without ranking any column in a single task."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import finite_or_null, named
from tillhouse.operators.joins import skew_join, filter_not_null
from tillhouse.operators.ordering import running_totals
from tillhouse.operators.reshape import build_struct
from tillhouse.sources.scratch import materialize


def correlate_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count``, ``pearson`` and ``spearman`` correlation of each column pair.

    Each pair uses the rows where both values are finite, and ties get their average rank.
    Both correlations are null if either column is constant in those rows.
    """
    column_indices = range(len(columns))
    values = rows.select(
        *(finite_or_null(named(columns[i])).alias(f"x{i}") for i in column_indices)
    )
    ranks = _compute_average_ranks(values)
    ranked = values
    for i in column_indices:
        column_ranks = (
            ranks.filter(F.col("side") == i).drop("side").toDF(f"x{i}", f"ranks{i}")
        )
        ranked = skew_join(ranked, column_ranks, [f"x{i}"], "left")

    def correlate_pair(left: int, right: int) -> Column:
        x, y = F.col(f"x{left}"), F.col(f"x{right}")
        return build_struct(
            left_column=F.lit(columns[left]),
            right_column=F.lit(columns[right]),
            row_count=F.regr_count(x, y),
            pearson=_pearson_correlation(x, y),
            spearman=_pearson_correlation(
                F.col(f"ranks{left}")[right], F.col(f"ranks{right}")[left]
            ),
        )

    correlations = F.array(
        *(correlate_pair(*pair) for pair in combinations(column_indices, 2))
    )
    return ranked.agg(correlations.alias("pairs")).select(F.inline("pairs"))


def _compute_average_ranks(values: DataFrame) -> DataFrame:
    """Rank each ``value`` of each column (``side``) over each pairing's non-null rows."""
    columns = values.columns
    unpivoted = values.select(
        "*", F.posexplode(F.array(*columns)).alias("side", "value")
    )
    value_counts = filter_not_null(unpivoted, "value").groupBy("side", "value")
    value_counts = value_counts.agg(*(F.count(name).alias(name) for name in columns))
    cumulative_columns = {f"to_{name}": F.col(name) for name in columns}
    ranks = F.array(*(F.col(f"to_{name}") - (F.col(name) - 1) / 2 for name in columns))
    totals = running_totals(value_counts, ["side"], ["value"], cumulative_columns)
    return materialize(totals.select("side", "value", ranks.alias("ranks")))


def _pearson_correlation(x: Column, y: Column) -> Column:
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
