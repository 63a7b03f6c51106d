"""Skew-resistant window operations that avoid sending a hot key or a whole table to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.values import floor_div
from tillhouse.operators.joins import skew_join
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize

Order = Sequence[Column | str]

# Number of low bits in monotonically_increasing_id that hold the row index within a partition.
_POSITION_BITS = 33


def position_in_task() -> Column:
    """Return the row's 0-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)


def top_k(rows: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based ``rank`` column.

    Spark applies a literal limit on a row number both before and after the shuffle, so each map
    task emits at most ``k`` rows per key, even for hot keys.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_rows(rows: DataFrame, count: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``count`` rows by ascending ``order_by``, with a 1-based ``position``."""
    entry = F.struct(F.struct(*order_by).alias("key"), F.struct("*").alias("row"))
    collected_df = (
        rows.orderBy(*order_by).limit(count).agg(F.collect_list(entry).alias("entries"))
    )
    exploded_df = collected_df.select(F.posexplode(F.sort_array("entries")))
    return exploded_df.select((F.col("pos") + 1).alias("position"), "col.row.*")


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add each amount's inclusive cumulative sum per key, and the key's total as ``<name>_total``.

    Rows are range-partitioned evenly. Each partition is summed independently and offset by the
    totals of the preceding partitions. The partitioned data is materialized because range
    boundaries are sampled and would change if recomputed.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn("_piece", _piece(keys))
    )
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(name) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    # Use a sort-merge join: the window needs this shuffle anyway, and a broadcast would send every
    # key to each task.
    joined_df = partitioned_df.join(
        _compute_range_offsets(partitioned_df, keys, amounts).hint("merge"),
        "_piece",
        "left",
    )
    return joined_df.withColumns(totals).drop("_piece")


def numbered(
    rows: DataFrame, order: Order, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per key as ``name``, and the key's row count as ``<name>_total``.

    Equivalent to ``running_totals`` over a constant 1, but uses the row index within each sorted
    range partition to avoid a second shuffle.
    """
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    partitioned_df = materialize(
        sorted_df.withColumns({"_piece": _piece(keys), "_at": position_in_task()})
    )
    offsets = _compute_range_offsets(
        partitioned_df, keys, {name: F.lit(1)}, F.min("_at").alias("_first")
    )
    row_number = F.col(name) + F.col("_at") - F.col("_first") + 1
    joined_df = partitioned_df.join(offsets, "_piece", "left")
    return joined_df.withColumn(name, row_number).drop("_piece", "_at", "_first")


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column
) -> DataFrame:
    """Add ``previous``, a struct of the ``order`` columns from the key's previous row, or null.

    ``order`` must be unique within a key, and ``bucket`` must be non-decreasing in that order. The
    lag is computed within each bucket; only the first and last rows of each bucket go through a
    second window over the whole key.
    """
    order_struct = F.struct(*order)
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    lagged_df = rows.withColumn("_bucket", bucket).withColumns(
        {
            "previous": F.lag(order_struct).over(bucket_window),
            "_continues": F.lead(F.lit(True)).over(bucket_window),
        }
    )
    is_first_in_bucket = F.col("previous").isNull()
    boundary_df = (
        lagged_df.filter(is_first_in_bucket | F.col("_continues").isNull())
        .withColumn(
            "_across",
            F.lag(order_struct).over(Window.partitionBy(*keys).orderBy(*order)),
        )
        .filter(is_first_in_bucket)
        .select(*rows.columns, F.col("_across").alias("previous"))
    )
    return (
        lagged_df.filter(~is_first_in_bucket)
        .select(*boundary_df.columns)
        .union(boundary_df)
    )


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    value: str,
    reach: int,
    block: int = 10_000,
) -> DataFrame:
    """Add ``preceding``, a null-padded array of ``value`` from the key's previous ``reach`` rows.

    Keys with more than ``block`` rows are split into blocks by row number. The trailing rows of
    each block are replicated into the next so that lags work across block boundaries.
    """

    def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
        lags = F.array(*(F.lag(value, i + 1).over(window) for i in range(reach)))
        return df.withColumn("preceding", lags)

    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys = materialize(key_counts.filter(F.col("_rows") > block))
    key_window = Window.partitionBy(*keys).orderBy(*order)
    if hot_keys.isEmpty():
        return add_lags(rows, key_window)

    non_skewed_df, skewed_df = (
        skew_join(rows, hot_keys, keys, how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    numbered_df = numbered(materialize(skewed_df), order, "_place", keys)
    row_number = F.col("_place")
    block_id = floor_div(row_number, block)
    replicated_df = numbered_df.withColumn(
        "_block", F.explode(F.sequence(block_id, floor_div(row_number + reach, block)))
    )
    lagged_df = add_lags(
        replicated_df, Window.partitionBy(*keys, "_block").orderBy(row_number)
    )
    deduplicated_df = lagged_df.filter(F.col("_block") == block_id).select(
        *rows.columns, "preceding"
    )
    return add_lags(non_skewed_df, key_window).unionByName(deduplicated_df)


def repeat_rows(
    rows: DataFrame, count_col: str, name: str, block: int = 100_000
) -> DataFrame:
    """Replicate each row by the count in ``count_col``, adding a 1-based copy number as ``name``.

    Rows with more than ``block`` copies are first split into blocks and spread across partitions.
    """
    count = F.col(count_col)
    block_start = F.col("_first")
    single_block_df = rows.filter(count.between(1, block)).withColumn(
        "_first", F.lit(1)
    )
    multi_block_df = (
        rows.filter(count > block)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), count, F.lit(block))))
        .repartition(shuffle_partitions(rows.sparkSession), *rows.columns, "_first")
    )
    copy_number = F.explode(
        F.sequence(block_start, F.least(block_start + (block - 1), count))
    )
    return (
        single_block_df.unionByName(multi_block_df)
        .withColumn(name, copy_number)
        .drop("_first")
    )


def _piece(keys: Sequence[str]) -> Column:
    """Return a struct that identifies a (key, range partition) group."""
    return F.struct(*keys, F.spark_partition_id().alias("_range"))


def _compute_range_offsets(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """For each (key, partition), sum each amount over preceding partitions and the whole key.

    The windows run on one pre-aggregated row per key and partition. The result is materialized so
    that Spark knows how small it is before deciding whether to shuffle the input for the join.
    """
    sums = (F.sum(amount).alias(name) for name, amount in amounts.items())
    key_window = Window.partitionBy(*(F.col("_piece")[key] for key in keys))
    preceding_window = key_window.orderBy("_piece._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return materialize(
        partitioned_df.groupBy("_piece")
        .agg(*sums, *extra_aggs)
        .withColumns(
            {f"{name}_total": F.sum(name).over(key_window) for name in amounts}
        )
        .withColumns(
            {name: F.zeroifnull(F.sum(name).over(preceding_window)) for name in amounts}
        )
    )
