"""Active user, new user and cohort retention metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_year, utc_date, week_start
from tillhouse.operators.joins import filter_not_null
from tillhouse.plans.periods import REPORTING_YEAR
from tillhouse.sources.tables import load_table

_WEEK_DAYS = 7
_MONTH_DAYS = 28


def count_active_users(events: DataFrame) -> DataFrame:
    """Count exact daily, 7-day and 28-day active users, and new users, per UTC day with events.

    On any date, a user is counted once through their most recent active day. Each active day
    therefore covers the span up to the user's next one, so spans can be pre-aggregated before they
    are exploded into days.
    """
    day = utc_date("event_time").alias("day")
    user_days = (
        filter_not_null(events, "user_id", "event_time")
        .select("user_id", day)
        .distinct()
    )
    window = Window.partitionBy("user_id").orderBy("day")
    spans = user_days.select(
        "day",
        F.least(
            F.datediff(F.lead("day").over(window), "day"), F.lit(_MONTH_DAYS)
        ).alias("span"),
        F.lag("day").over(window).isNull().alias("is_new"),
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    exploded = (
        spans.groupBy("day", "span", "is_new").count().withColumn("age", day_offsets)
    )

    days_since_active = F.col("age")
    conditions = {
        "daily_users": days_since_active == 0,
        "weekly_users": days_since_active < _WEEK_DAYS,
        "monthly_users": days_since_active < _MONTH_DAYS,
        "new_users": (days_since_active == 0) & F.col("is_new"),
    }
    user_counts = exploded.groupBy(
        F.date_add("day", days_since_active).alias("event_date")
    ).agg(
        *(
            F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        )
    )
    return user_counts.filter(F.col("daily_users") > 0)


def measure_retention(events: DataFrame, year: int) -> DataFrame:
    """Compute weekly retention, with users grouped by their first active week of the UTC year."""
    week = week_start(utc_date("event_time")).alias("week")
    year_events = filter_not_null(events, "user_id").filter(in_year("event_time", year))
    # Window partitions stay small: at most 54 rows per user, and 54 per cohort after aggregation.
    user_weeks = year_events.select("user_id", week).distinct()
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / _WEEK_DAYS)
        .cast("int")
        .alias("weeks_later")
    )

    cohort_size = F.max("count").over(Window.partitionBy("cohort_week"))
    return (
        cohorts.groupBy("cohort_week", weeks_later)
        .count()
        .select(
            "cohort_week",
            "weeks_later",
            cohort_size.alias("cohort_size"),
            F.col("count").alias("active_users"),
            (F.col("count") / cohort_size).alias("retention"),
        )
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active and new user counts for each day of the event history."""
    return count_active_users(load_table(spark, data_dir, "user_events"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cohort retention for the reporting year."""
    return measure_retention(load_table(spark, data_dir, "user_events"), REPORTING_YEAR)
