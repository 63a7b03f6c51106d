"""Training data for ranking models, with point-in-time features to prevent data leakage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import DAY, WEEK
from tillhouse.operators.joins import skew_join
from tillhouse.operators.timelines import count_in_lookback, with_subsequent_event_flags
from tillhouse.plans.behaviour.actions import (
    USER_AND_PRODUCT,
    is_event_type,
    product_actions,
)
from tillhouse.schemas import PURCHASE, VIEW
from tillhouse.session import shuffles_sized_for
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_table, overwrite_table


def build_view_features(
    events: DataFrame, output: str, table_format: str = "parquet"
) -> DataFrame:
    """Write each distinct view with 7-day view and purchase counts for its user and its product.

    The lookback window excludes the view's own timestamp. ``label`` indicates whether the user
    purchased the product within the next 24 hours, both bounds inclusive.
    """
    actions = product_actions(events, VIEW, PURCHASE)
    # Each action of a hot key appears twice in the sort: at its event time and a week later.
    with shuffles_sized_for(events.sparkSession, 2 * actions.count()):
        features = _build_view_features(materialize(actions.distinct()))
        return overwrite_table(features, output, table_format=table_format)


def _build_view_features(actions: DataFrame) -> DataFrame:
    views = actions.filter(is_event_type(VIEW))
    purchases = actions.filter(is_event_type(PURCHASE))
    label_conditions = {"label": F.lit(True)}
    labeled_views = with_subsequent_event_flags(
        views, purchases, USER_AND_PRODUCT, "event_time", DAY, label_conditions
    )
    feature_columns = []
    for entity in ("user", "product"):
        count_conditions = {
            f"{entity}_views": is_event_type(VIEW),
            f"{entity}_purchases": is_event_type(PURCHASE),
        }
        lookback_counts = count_in_lookback(
            actions,
            f"{entity}_id",
            "event_time",
            WEEK,
            is_event_type(VIEW),
            count_conditions,
        )
        labeled_views = skew_join(
            labeled_views, lookback_counts, [f"{entity}_id", "event_time"], "left"
        )
        feature_columns += count_conditions
    view_time = F.col("event_time").alias("view_time")
    return labeled_views.select(*USER_AND_PRODUCT, view_time, *feature_columns, "label")


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and a label for every product view and return the written table."""
    gold_path = f"{create_scratch_folder(spark, 'gold')}/view_features"
    return build_view_features(load_table(spark, data_dir, "user_events"), gold_path)
