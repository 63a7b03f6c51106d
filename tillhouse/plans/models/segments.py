"""Segment users by browsing and purchase activity."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.operators.reshape import build_struct
from tillhouse.plans.behaviour.actions import (
    FUNNEL_STEPS,
    deduplicate_events,
    funnel_step_counts,
)
from tillhouse.plans.models.training import feature_vector
from tillhouse.sources.model_cards import read_model_card, write_model_card
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_table

COUNT_COLUMNS = (*FUNNEL_STEPS, "active_days")

_MAX_KMEANS_RUNS = 10


def count_activity(events: DataFrame) -> DataFrame:
    """Count each user's views, cart additions, purchases and active UTC days."""
    deduplicated = deduplicate_events(events, "user_id", "event_time")
    active_days = F.count_distinct(utc_date("event_time")).alias("active_days")
    return deduplicated.groupBy("user_id").agg(*funnel_step_counts(), active_days)


def segment_users(events: DataFrame, model_dir: str, segments: int = 5) -> DataFrame:
    """Run k-means on ln(1 + count), save the centroids and assign every user to a segment.

    Segments are numbered from least to most active.
    """
    activity = materialize(count_activity(events))
    # Collapse users with identical counts into one weighted point, leaving far fewer rows to fit.
    features = feature_vector({name: F.log1p(name) for name in COUNT_COLUMNS})
    points = materialize(
        activity.groupBy(*COUNT_COLUMNS)
        .count()
        .select(features.alias("features"), "count")
    )
    centroids, cost = _fit_centroids(points, segments)
    if not centroids:
        return activity.withColumn("segment", F.lit(0))

    parameters = {"inputs": COUNT_COLUMNS, "centres": sorted(centroids, key=sum)}
    write_model_card(
        events.sparkSession, model_dir, parameters, {"squared_distance": cost}
    )
    return _with_segment(activity, model_dir)


def assign_segments(events: DataFrame, model_dir: str) -> DataFrame:
    """Assign each user in ``events``, including new users, to the nearest saved centroid."""
    return _with_segment(count_activity(events), model_dir)


def _fit_centroids(points: DataFrame, segments: int) -> tuple[list[list[float]], float]:
    """Fit k-means and return the centroids and the within-cluster sum of squared distances."""
    first_points = points.take(segments + 1)
    if len(first_points) <= segments:
        return [point["features"].toArray().tolist() for point in first_points], 0.0

    # An initialization can produce an empty cluster; if so, retry with the next seed.
    for seed in range(_MAX_KMEANS_RUNS):
        model = KMeans(
            k=segments, weightCol="count", maxIter=100, tol=1e-3, seed=seed
        ).fit(points)
        if all(model.summary.clusterSizes):
            break
    return [
        centroid.tolist() for centroid in model.clusterCenters()
    ], model.summary.trainingCost


def _with_segment(activity: DataFrame, model_dir: str) -> DataFrame:
    centroids = read_model_card(activity.sparkSession, model_dir)["parameters"][
        "centres"
    ]
    candidates = [
        build_struct(distance=_squared_distance(centroid), segment=F.lit(segment_id))
        for segment_id, centroid in enumerate(centroids)
    ]
    return activity.withColumn("segment", F.array_min(F.array(*candidates))["segment"])


def _squared_distance(centroid: Sequence[float]) -> Column:
    return sum(
        (F.log1p(name) - value) ** 2 for name, value in zip(COUNT_COLUMNS, centroid)
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user in the event history with activity counts and one of five segments."""
    return segment_users(
        load_table(spark, data_dir, "user_events"),
        create_scratch_folder(spark, "model"),
    )
