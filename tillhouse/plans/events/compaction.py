"""Compaction of small files from streaming appends into larger files partitioned by date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.operators.joins import skew_join
from tillhouse.plans.events.event_table import (
    DAY_COLUMN,
    EventTable,
    day_partition_dir,
    is_one_day,
)
from tillhouse.session import shuffle_partitions
from tillhouse.sources.batch_table import BatchTable


def compact_events(
    spark: SparkSession,
    silver: str,
    rows_per_file: int = 5_000_000,
    table_format: str | None = None,
) -> DataFrame:
    """Compact the event table at ``silver`` by UTC date and return a daily summary of the result.

    Only dates with new rows since the last run are rewritten, into files of at most
    ``rows_per_file`` rows. The new files are committed once every date's row count is verified;
    until then, or after an interruption, readers see the old files. Concurrent streaming appends
    are safe. Delta tables use Delta's own compaction instead.
    """
    table = EventTable(spark, silver, table_format)
    if isinstance(table.stored, BatchTable):
        _compact_fragmented_partitions(table.stored, table.time, rows_per_file)
    else:
        table.stored.optimize(table.time)
    return (
        table.stored.read()
        .groupBy(utc_date(table.time).alias(DAY_COLUMN))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            F.min(table.time).alias("first_time"),
            F.max(table.time).alias("last_time"),
            F.count_distinct("_metadata.file_name").alias("file_count"),
        )
    )


def _compact_fragmented_partitions(
    table: BatchTable, time: str, rows_per_file: int
) -> None:
    event_date = utc_date(time).alias(DAY_COLUMN)

    def repartition_by_date(events: DataFrame) -> DataFrame:
        file_counts = events.groupBy(event_date).agg(
            F.ceil(F.count("*") / rows_per_file).alias("_files")
        )
        # Assign rows to each date's files by position, so that many identical rows don't cause skew.
        indexed_events = events.select(
            "*", event_date, F.monotonically_increasing_id().alias("_position")
        )
        joined = skew_join(indexed_events, file_counts, [DAY_COLUMN], match_nulls=True)
        file_number = F.pmod("_position", "_files")
        repartitioned = joined.repartition(
            shuffle_partitions(table.spark), DAY_COLUMN, file_number
        )
        return repartitioned.drop("_position", "_files")

    def verify_row_counts(old: DataFrame, new: DataFrame) -> None:
        signed_rows = old.select(event_date, F.lit(1).alias("sign")).union(
            new.select(event_date, F.lit(-1))
        )
        count_diffs = signed_rows.groupBy(DAY_COLUMN).agg(
            F.sum("sign").alias("lost_rows")
        )
        mismatch = count_diffs.filter(F.col("lost_rows") != 0).first()
        if mismatch:
            raise RuntimeError(
                f"compaction of {table.path} changed a row count: {mismatch}"
            )

    parts = table.parts()
    if not parts:
        raise FileNotFoundError(f"nothing has been written to {table.path}")
    uncompacted_parts = [part for part in parts if not is_one_day(part)]
    # Safe to collect: the result has only one row per calendar date.
    affected_partitions = {
        day_partition_dir(row[0])
        for row in table.read(uncompacted_parts).select(event_date).distinct().collect()
    }
    if affected_partitions:
        parts_to_rewrite = uncompacted_parts + [
            part for part in parts if part.rpartition("/")[2] in affected_partitions
        ]
        write_options = {"partitionBy": DAY_COLUMN, "maxRecordsPerFile": rows_per_file}
        table.rewrite(
            repartition_by_date, parts_to_rewrite, verify_row_counts, **write_options
        )
