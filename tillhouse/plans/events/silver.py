"""Cleaning and backfill jobs for the silver event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_year, utc_date
from tillhouse.functions.values import (
    ascii_lower,
    ascii_upper,
    first_matching_label,
    trim_to_null,
)
from tillhouse.operators.joins import null_safe_anti_join
from tillhouse.operators.timelines import filter_to_matching_slots
from tillhouse.plans.events.decoding import decode_events, has_content
from tillhouse.plans.events.event_table import EventTable
from tillhouse.plans.periods import REPORTING_YEAR
from tillhouse.schemas import EVENTS_SCHEMA
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_for_parsing, load_table, overwrite_table


def clean_events(
    events: DataFrame,
    output: str,
    rejects: str,
    year: int,
    table_format: str = "parquet",
) -> DataFrame:
    """Normalize and deduplicate one UTC year of events, and write them partitioned by date.

    Invalid rows go to ``rejects`` with a rejection reason. Both tables are overwritten. Returns the
    clean table, where ``copies`` is the number of input rows merged into each event.
    """
    reject_reason = first_matching_label(
        no_user=trim_to_null("user_id").isNull(),
        no_type=trim_to_null("event_type").isNull(),
        no_time=F.col("event_time").isNull(),
        outside_period=~in_year("event_time", year),
    )
    rejected = events.withColumn("reason", reject_reason).filter(
        reject_reason.isNotNull()
    )
    overwrite_table(rejected, rejects, table_format=table_format)

    by_event = events.filter(reject_reason.isNull()).groupBy(
        trim_to_null("user_id").alias("user_id"),
        ascii_lower(trim_to_null("event_type")).alias("event_type"),
        ascii_upper(trim_to_null("product_id")).alias("product_id"),
        "event_time",
        trim_to_null("ip_address").alias("ip_address"),
    )
    cleaned = by_event.agg(
        utc_date("event_time").alias("event_date"), F.count("*").alias("copies")
    )
    return overwrite_table(cleaned, output, ["event_date"], table_format)


def backfill_events(
    messages: DataFrame, silver: str, table_format: str | None = None
) -> DataFrame:
    """Insert the events in ``messages`` that are missing from ``silver``, and return the table.

    The insert is atomic and leaves existing rows unchanged, so the job is idempotent and safe to
    retry after an interruption.
    """
    table = EventTable(messages.sparkSession, silver, table_format, EVENTS_SCHEMA)
    events = (
        decode_events(messages)
        .filter(has_content())
        .withColumnRenamed("timestamp", table.time)
    )
    events = materialize(events.distinct())
    existing_events = filter_to_matching_slots(table.stored.read(), events, table.time)
    table.stored.add(
        table.fitted(null_safe_anti_join(events, existing_events, events.columns))
    )
    return table.stored.read()


def silver_event_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the event history for the reporting year."""
    work_dir = create_scratch_folder(spark, "silver")
    events = load_table(spark, data_dir, "user_events")
    return clean_events(
        events, f"{work_dir}/events", f"{work_dir}/rejects", REPORTING_YEAR
    )


def silver_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the event history by replaying the retained messages."""
    silver_path = f"{create_scratch_folder(spark, 'silver')}/events"
    overwrite_table(load_table(spark, data_dir, "user_events"), silver_path)
    return backfill_events(
        load_for_parsing(spark, data_dir, "topic_messages"), silver_path
    )
