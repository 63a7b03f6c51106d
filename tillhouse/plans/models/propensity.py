"""Predict which recently active users will make a purchase in the coming week."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    DAY,
    WEEK,
    in_time_range,
    to_utc,
    to_micros,
    micros_between,
)
from tillhouse.functions.values import floor_div
from tillhouse.operators.joins import filter_not_null
from tillhouse.plans.behaviour.actions import (
    FUNNEL_STEPS,
    deduplicate_events,
    funnel_step_counts,
)
from tillhouse.plans.models import training
from tillhouse.plans.periods import CUTOFF
from tillhouse.sources.model_cards import write_model_card
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_table

HORIZON_DAYS = 7
ACTIVE_DAYS = 28
LOOKBACK_DAYS = 42

_RESULT_SCHEMA = "user_id string, label boolean, probability double"


def predict_purchases(events: DataFrame, model_dir: str, cutoff: datetime) -> DataFrame:
    """Return recently active users' purchase probability and label for the week from ``cutoff``.

    The model is trained on examples from one week earlier, whose labels are all known by the
    cutoff. No data from the cutoff onward leaks into training or features.
    """
    cutoff = to_utc(cutoff)
    in_period = in_time_range(
        "event_time", cutoff - LOOKBACK_DAYS * DAY - WEEK, cutoff + WEEK
    )
    day = floor_div(micros_between(F.lit(cutoff), "event_time"), to_micros(DAY)).alias(
        "day"
    )
    recent_events = deduplicate_events(
        filter_not_null(events, "user_id").filter(in_period)
    )
    daily_counts = materialize(
        recent_events.groupBy("user_id", day).agg(*funnel_step_counts())
    )

    train_df = materialize(_build_labelled_examples(daily_counts, -HORIZON_DAYS))
    test_df = _build_labelled_examples(daily_counts, 0)
    if train_df.isEmpty():
        return training.empty_result_or_raise(
            test_df, _RESULT_SCHEMA, "users active before the last week"
        )
    training.fit_classifier(train_df, model_dir)

    scored = materialize(training.with_probability(test_df, model_dir))
    parameters = {
        **training.CLASSIFIER_PARAMETERS,
        "inputs": list(_feature_aggregates()),
        "cutoff": cutoff,
    }
    write_model_card(
        events.sparkSession, model_dir, parameters, training.evaluate_classifier(scored)
    )
    return scored


def _build_labelled_examples(daily_counts: DataFrame, start_day: int) -> DataFrame:
    """Build features and a next-week label for users active shortly before ``start_day``."""
    age = F.col("age")
    with_age = daily_counts.withColumn("age", start_day - F.col("day"))
    examples = with_age.groupBy("user_id").agg(
        F.bool_or(age.between(1, ACTIVE_DAYS)).alias("is_active"),
        F.bool_or(age.between(1 - HORIZON_DAYS, 0) & (F.col("purchases") > 0)).alias(
            "label"
        ),
        training.feature_vector(_feature_aggregates()).alias("features"),
    )
    return examples.filter("is_active").drop("is_active")


def _feature_aggregates() -> dict[str, Column]:
    """Return the features as aggregates of a user's daily counts. ``age`` 1 is the previous day."""
    age = F.col("age")
    in_lookback = age.between(1, LOOKBACK_DAYS)
    counts = {
        step: F.sum(F.when(in_lookback, F.col(step))) for step in FUNNEL_STEPS
    } | {
        "active_days": F.count_if(in_lookback),
        "buying_days": F.count_if(in_lookback & (F.col("purchases") > 0)),
        "active_days_last_week": F.count_if(age.between(1, HORIZON_DAYS)),
        "days_since_last_event": F.min(F.when(in_lookback, age)),
    }
    return {f"log_{name}": training.log_count(count) for name, count in counts.items()}


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probabilities for users active shortly before the standard cutoff."""
    events = load_table(spark, data_dir, "user_events")
    return predict_purchases(events, create_scratch_folder(spark, "model"), CUTOFF)
