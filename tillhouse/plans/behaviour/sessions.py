"""Sessionization of user events by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.timelines import with_session_start
from tillhouse.plans.behaviour.actions import deduplicate_events, is_event_type
from tillhouse.schemas import PURCHASE
from tillhouse.sources.tables import load_table

SESSION_GAP = timedelta(minutes=30)


def cut_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each session's start, end and counts of events, distinct products and purchases."""
    deduplicated = deduplicate_events(events, "user_id", "event_time")
    sessionized = with_session_start(deduplicated, "user_id", "event_time", gap)
    return sessionized.groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count("*").alias("events"),
        F.count_distinct("product_id").alias("products"),
        F.count_if(is_event_type(PURCHASE)).alias("purchases"),
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event history, splitting on more than 30 minutes of inactivity."""
    return cut_sessions(load_table(spark, data_dir, "user_events"))
