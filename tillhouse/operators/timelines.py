"""Time-based operators (sessionization, lookahead and lookback) that avoid range joins.

Each operator buckets rows by time, so that even the most skewed key is spread over many tasks and
its rows are never compared pairwise.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import DAY, to_micros, micros_between, time_bucket
from tillhouse.functions.values import floor_div, null_as_false
from tillhouse.operators.joins import skew_join, filter_not_null
from tillhouse.operators.ordering import running_totals
from tillhouse.operators.reshape import build_struct
from tillhouse.session import estimate_num_partitions
from tillhouse.sources.scratch import materialize

# Maximum time ranges in a filter. Beyond this, ranges are merged to keep predicate pushdown cheap.
_MAX_RANGES = 16


def with_session_start(df: DataFrame, key: str, time: str, gap: timedelta) -> DataFrame:
    """Add ``session_start``, where a session ends when its key is inactive for more than ``gap``.

    A key's rows in the same bucket of width ``gap`` always share a session. The per-key window thus
    needs only one row per bucket, so its size is bounded by the time range, not the row count.
    """
    bucketed = df.withColumn("_slot", time_bucket(time, gap))
    buckets = bucketed.groupBy(key, "_slot").agg(
        F.min(time).alias("first"), F.max(time).alias("last")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    is_same_session = null_as_false(
        micros_between(F.lag("last").over(window), "first") <= to_micros(gap)
    )
    boundaries = buckets.withColumn("opening", F.when(~is_same_session, F.col("first")))
    session_starts = boundaries.select(
        key, "_slot", F.max("opening").over(window).alias("session_start")
    )
    return skew_join(bucketed, session_starts, [key, "_slot"]).drop("_slot")


def with_subsequent_event_flags(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    within: timedelta,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Add a flag per condition indicating whether a matching event follows the anchor.

    The event must have the same keys and occur 0 to ``within`` after the anchor, inclusive. With
    buckets of width ``within``, only two matching events need checking: the last one in the
    anchor's bucket and the first one in the next bucket.
    """
    exploded_events = events.withColumn("_ahead", F.explode(F.lit([0, 1])))
    is_same_bucket = F.col("_ahead") == 0
    agg_exprs = []
    for name, condition in conditions.items():
        agg_exprs.append(
            F.max(F.when(condition & is_same_bucket, F.col(time))).alias(
                f"_last_{name}"
            )
        )
        agg_exprs.append(
            F.min(F.when(condition & ~is_same_bucket, F.col(time))).alias(
                f"_next_{name}"
            )
        )
    bucket = time_bucket(time, within)
    buckets = exploded_events.groupBy(
        *keys, (bucket - F.col("_ahead")).alias("_slot")
    ).agg(*agg_exprs)

    def has_subsequent_event(name: str) -> Column:
        in_next_bucket = micros_between(time, f"_next_{name}") <= to_micros(within)
        return null_as_false(
            (F.col(f"_last_{name}") >= F.col(time)) | in_next_bucket
        ).alias(name)

    joined = skew_join(
        anchors.withColumn("_slot", bucket), buckets, [*keys, "_slot"], "left"
    )
    return joined.select(*anchors.columns, *map(has_subsequent_event, conditions))


def summarize_lookback(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    bucket_width: timedelta,
    num_buckets: int,
) -> DataFrame:
    """Return the event ``count`` and ``first`` and ``last`` times in each anchor's lookback window.

    Events are matched on ``keys``. The window spans ``num_buckets * bucket_width`` and includes
    both ends. Anchors must be distinct.

    Each anchor is exploded into one probe row per bucket that its window overlaps. Probes are
    sorted with the bucket's events to get running aggregates: in descending time order for the
    earliest bucket and ascending order for the others.
    """
    width_micros = to_micros(bucket_width)
    time_micros = F.unix_micros(time)
    offset = F.col("_back")
    bucket = floor_div(time_micros, width_micros)
    probes = anchors.withColumn(
        "_back", F.explode(F.lit(list(range(num_buckets + 1))))
    ).select(
        *keys,
        (bucket - offset).alias("_slot"),
        F.when(offset == num_buckets, time_micros - num_buckets * width_micros)
        .otherwise(time_micros)
        .alias("_at"),
        build_struct(time=F.col(time), earliest=offset == num_buckets).alias("_probe"),
    )
    bucketed_events = events.select(
        *keys,
        bucket.alias("_slot"),
        time_micros.alias("_at"),
        F.col(time).alias("_event"),
    )

    def build_running_stats(sort_order: Column) -> Column:
        # The default window frame includes all rows with the same timestamp as the probe.
        window = Window.partitionBy(*keys, "_slot").orderBy(sort_order)
        agg_funcs = {"count": F.count, "first": F.min, "last": F.max}
        return build_struct(
            **{name: func("_event").over(window) for name, func in agg_funcs.items()}
        )

    desc_stats = build_running_stats(F.desc("_at"))
    asc_stats = build_running_stats(F.asc("_at"))
    stats = F.when(F.col("_probe.earliest"), desc_stats).otherwise(asc_stats)
    with_stats = probes.unionByName(
        bucketed_events, allowMissingColumns=True
    ).withColumn("_read", stats)
    return (
        filter_not_null(with_stats, "_probe")
        .groupBy(*keys, F.col("_probe.time").alias(time))
        .agg(
            F.sum("_read.count").alias("count"),
            F.min("_read.first").alias("first"),
            F.max("_read.last").alias("last"),
        )
    )


def count_in_lookback(
    events: DataFrame,
    key: str,
    time: str,
    lookback: timedelta,
    is_anchor: Column,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Count events per condition in the lookback window of each anchor's ``key`` and ``time``.

    The window includes its start and excludes the anchor's timestamp. Each key is sorted in one
    task, unless it has more events than an average partition; such skewed keys are split into
    ranges of equal size. There are always fewer skewed keys than tasks.
    """
    flags = {name: null_as_false(cond) for name, cond in conditions.items()} | {
        "_anchor": null_as_false(is_anchor)
    }
    flagged_events = filter_not_null(events, time).select(
        key,
        F.unix_micros(time).alias("_at"),
        *(flags[name].alias(name) for name in flags),
    )
    total_rows = events.count()
    rows_per_partition = total_rows // estimate_num_partitions(
        events.sparkSession, total_rows
    )
    key_counts = events.groupBy(key).agg(F.count("*").alias("_rows"))
    skewed_keys = materialize(key_counts.filter(F.col("_rows") > rows_per_partition))
    non_skewed_events, skewed_events = (
        skew_join(flagged_events, skewed_keys, [key], how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    counts = _count_lookback_by_key(
        non_skewed_events, key, lookback, [*conditions]
    ).unionByName(_count_lookback_by_range(skewed_events, key, lookback, [*conditions]))
    return counts.select(key, F.timestamp_micros("_at").alias(time), *conditions)


def filter_to_matching_slots(
    history: DataFrame, recent: DataFrame, time: str, bucket_width: timedelta = DAY
) -> DataFrame:
    """Filter ``history`` to the time buckets present in ``recent``, allowing file skipping.

    Null timestamps count as one additional bucket. The size of the collected bucket list is bounded
    by the time range, regardless of the row count.
    """
    bucket = time_bucket(time, bucket_width)
    recent_buckets = {row[0] for row in recent.select(bucket).distinct().collect()}
    bucket_ids = sorted(recent_buckets - {None})
    null_filter = F.col(time).isNull() & F.lit(None in recent_buckets)

    def get_bucket_start(bucket_id: int) -> Column:
        return F.timestamp_micros(F.lit(bucket_id * to_micros(bucket_width)))

    range_filters = [
        (F.col(time) >= get_bucket_start(first))
        & (F.col(time) < get_bucket_start(last + 1))
        for first, last in _covering_ranges(bucket_ids)
    ]
    # The range filters are pushed down to the scan; isin drops the extra rows in merged ranges.
    return history.filter(reduce(or_, range_filters, null_filter)).filter(
        ~null_as_false(~bucket.isin(bucket_ids))
    )


def _count_lookback_by_key(
    marks: DataFrame, key: str, lookback: timedelta, flag_cols: Sequence[str]
) -> DataFrame:
    """Compute ``count_in_lookback`` for non-skewed keys with a single sort.

    Subtract the running count before the window's start from the running count before the anchor.
    """
    window = Window.partitionBy(key).orderBy("_at")
    # Spark evaluates an expanding frame incrementally, but recomputes a sliding frame for each row.
    preceding = window.rangeBetween(Window.unboundedPreceding, -1)
    expired = window.rangeBetween(Window.unboundedPreceding, -1 - to_micros(lookback))
    with_counts = marks.withColumns(
        {
            name: F.count_if(name).over(preceding) - F.count_if(name).over(expired)
            for name in flag_cols
        }
    )
    is_duplicate = null_as_false(F.lag("_at").over(window) == F.col("_at"))
    anchors = with_counts.filter("_anchor").withColumn("_repeats", is_duplicate)
    return anchors.filter(~F.col("_repeats")).select(key, "_at", *flag_cols)


def _count_lookback_by_range(
    marks: DataFrame, key: str, lookback: timedelta, flag_cols: Sequence[str]
) -> DataFrame:
    """Compute ``count_in_lookback`` for skewed keys with a running total.

    Each event contributes +1 at its timestamp and -1 when it expires ``lookback`` later.
    """
    increment = build_struct(_at=F.col("_at"), _sign=F.lit(1))
    decrement = build_struct(
        _at=F.try_add("_at", F.lit(to_micros(lookback))), _sign=F.lit(-1)
    )
    deltas = marks.select(
        key, "_anchor", *flag_cols, F.inline(F.array(increment, decrement))
    )
    sign = F.col("_sign")
    net_deltas = (
        filter_not_null(deltas, "_at")
        .groupBy(key, "_at")
        .agg(
            F.bool_or(F.col("_anchor") & (sign > 0)).alias("_anchor"),
            *(F.sum(sign * F.col(name).cast("int")).alias(name) for name in flag_cols),
        )
    )
    totals = running_totals(
        net_deltas, [key], ["_at"], {f"_{name}": F.col(name) for name in flag_cols}
    )
    prior_counts = ((F.col(f"_{name}") - F.col(name)).alias(name) for name in flag_cols)
    return totals.filter("_anchor").select(key, "_at", *prior_counts)


def _covering_ranges(bucket_ids: Sequence[int]) -> list[tuple[int, int]]:
    """Cover the sorted IDs with up to ``_MAX_RANGES`` inclusive ranges, split at the widest gaps."""
    if not bucket_ids:
        return []
    gaps = [
        (low, high) for low, high in zip(bucket_ids, bucket_ids[1:]) if high - low > 1
    ]
    split_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    starts = [bucket_ids[0], *(high for _, high in split_gaps)]
    ends = [*(low for low, _ in split_gaps), bucket_ids[-1]]
    return list(zip(starts, ends))
