"""Forecast daily purchases per category for the coming week."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import WEEK, in_time_range, to_utc, utc_date
from tillhouse.operators.joins import filter_not_null
from tillhouse.operators.reshape import build_struct
from tillhouse.plans.behaviour.actions import deduplicate_events, is_event_type
from tillhouse.plans.catalog.facts import with_product_facts
from tillhouse.plans.periods import CUTOFF
from tillhouse.schemas import PURCHASE
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_tables, overwrite_table

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.9

# Weighted purchase count at which category and shop-wide weekday seasonality get equal weight.
PATTERN_PURCHASES = 1000

_WEEK_DAYS = 7


def forecast_demand(
    events: DataFrame,
    products: DataFrame,
    output: str,
    cutoff: datetime,
    weeks: int = 7,
) -> DataFrame:
    """Write forecast and actual purchases for the seven UTC days starting on the ``cutoff`` date.

    A category's forecast is its exponentially weighted weekly average over the past ``weeks``,
    split by weekday seasonality. Small categories are shrunk towards the shop-wide seasonality.
    """
    start = to_utc(cutoff).replace(hour=0, minute=0, second=0, microsecond=0)
    in_period = in_time_range("event_time", start - weeks * WEEK, start + WEEK)
    purchases = deduplicate_events(events.filter(is_event_type(PURCHASE) & in_period))
    categorized = filter_not_null(
        with_product_facts(purchases, products), "category_id"
    )
    days_ahead = F.datediff(utc_date("event_time"), F.lit(start.date())).alias("day")
    daily_counts = materialize(categorized.groupBy("category_id", days_ahead).count())

    day = F.col("day")
    weighted = F.when(
        day < 0, F.col("count") * F.pow(WEEKLY_DECAY, F.floor((-day - 1) / _WEEK_DAYS))
    )
    weekday_counts = [
        F.zeroifnull(F.sum(F.when(F.pmod(day, F.lit(_WEEK_DAYS)) == offset, weighted)))
        for offset in range(_WEEK_DAYS)
    ]
    total = F.sum(weighted)
    shop_shares = daily_counts.agg(
        *(F.zeroifnull(count / total) for count in weekday_counts)
    ).first()
    level = total / sum(WEEKLY_DECAY**age for age in range(weeks))

    forecasts = [
        build_struct(
            forecast_date=F.date_add(F.lit(start.date()), offset),
            actual=F.sum(F.when(day == offset, F.col("count")).otherwise(0)),
            forecast=level
            * (count + PATTERN_PURCHASES * shop_share)
            / (total + PATTERN_PURCHASES),
        )
        for offset, (count, shop_share) in enumerate(zip(weekday_counts, shop_shares))
    ]
    category_forecasts = daily_counts.groupBy("category_id").agg(
        total.alias("total"), F.array(*forecasts).alias("days")
    )
    with_history = filter_not_null(category_forecasts, "total")
    return overwrite_table(with_history.select("category_id", F.inline("days")), output)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the week starting at the standard cutoff from the previous seven weeks."""
    output = f"{create_scratch_folder(spark, 'gold')}/demand_forecast"
    return forecast_demand(
        *load_tables(spark, data_dir, "user_events", "products"), output, CUTOFF
    )
