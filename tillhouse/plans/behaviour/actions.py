"""Event filters and aggregates shared across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import filter_not_null
from tillhouse.schemas import ADD_TO_CART, EVENTS_SCHEMA, PURCHASE, VIEW

USER_AND_PRODUCT = ["user_id", "product_id"]

# Event type of each purchase funnel step, keyed by the name of its count column.
FUNNEL_STEPS = {"views": VIEW, "carts": ADD_TO_CART, "purchases": PURCHASE}


def is_event_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches one of the given types."""
    return F.col("event_type").isin(*event_types)


def funnel_step_counts() -> list[Column]:
    """Return the aggregate expressions for ``views``, ``carts`` and ``purchases``."""
    return [
        F.count_if(is_event_type(step)).alias(name)
        for name, step in FUNNEL_STEPS.items()
    ]


def deduplicate_events(events: DataFrame, *required: str) -> DataFrame:
    """Drop events with a null in any ``required`` column and deduplicate redelivered events."""
    return filter_not_null(events, *required).select(*EVENTS_SCHEMA.names).distinct()


def product_actions(events: DataFrame, *event_types: str) -> DataFrame:
    """Select user, product, time and type for the given event types, dropping rows with nulls."""
    valid_events = filter_not_null(events, *USER_AND_PRODUCT, "event_time").filter(
        is_event_type(*event_types)
    )
    return valid_events.select(*USER_AND_PRODUCT, "event_time", "event_type")
