"""Training, batch serving and version promotion for the personalized recommender."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import WEEK, is_before, to_utc
from tillhouse.operators.joins import skew_join
from tillhouse.plans.periods import CUTOFF
from tillhouse.plans.recommendations.evaluation import ranking_metrics
from tillhouse.plans.recommendations.taste import (
    LIST_LENGTH,
    NEIGHBOURS,
    PARAMETERS,
    TasteModel,
    interactions,
    summarize,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.batch_table import BatchTable
from tillhouse.sources.model_cards import write_model_card
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_table, overwrite_table

logger = logging.getLogger(__name__)

_VERSIONS_SCHEMA = (
    "version int, trained_until timestamp, users bigint, precision double, recall double,"
    " hit_rate double, ndcg double, incumbent_ndcg double, promoted boolean, serving_version int"
)


def recommend_by_taste(
    events: DataFrame,
    model_dir: str,
    output: str,
    cutoff: datetime,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Train on events before ``cutoff`` and write ten unseen products for each training user.

    Recommendations come from the saved model. Their metrics on the following week are written to
    the model card.
    """
    spark = events.sparkSession
    train_df, test_df = _train_test_split(events, cutoff)
    TasteModel.fit(train_df, neighbours).save(model_dir)
    recommendations = overwrite_table(
        TasteModel.load(spark, model_dir).recommend(train_df, LIST_LENGTH), output
    )
    parameters = {**PARAMETERS, "neighbours": neighbours, "cutoff": cutoff}
    write_model_card(
        spark,
        model_dir,
        parameters,
        _evaluate_recommendations(recommendations, test_df),
    )
    return recommendations


def retrain_recommender(
    events: DataFrame, registry: str, as_of: datetime, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Train a new version, promote it if it beats the incumbent's NDCG, and return all versions.

    The week before ``as_of`` is held out, and both models are evaluated on it for the same users. A
    single commit records the new version and sets the serving version. Rerunning with an ``as_of``
    at or before the previous one is a no-op.
    """
    spark = events.sparkSession
    versions = BatchTable(spark, f"{registry}/versions", _VERSIONS_SCHEMA)
    cutoff = to_utc(as_of) - WEEK
    if not versions.read_last().filter(~is_before("trained_until", cutoff)).isEmpty():
        return versions.read()

    incumbent = serving_version(spark, registry)
    version = max(versions.last_batch_id(), 0) + 1
    train_df, test_df = _train_test_split(events, cutoff)
    TasteModel.fit(train_df, neighbours).save(_model_dir(registry, version))
    test_user_history = skew_join(
        train_df, test_df.select("user_id").distinct(), ["user_id"], "left_semi"
    )
    test_user_history = materialize(test_user_history)

    def evaluate(model_version: int | None) -> dict[str, float | None]:
        if model_version is None:
            return {"ndcg": None}
        model = TasteModel.load(spark, _model_dir(registry, model_version))
        return _evaluate_recommendations(
            model.recommend(test_user_history, LIST_LENGTH), test_df
        )

    metrics, incumbent_metrics = run_concurrently(
        spark, lambda: evaluate(version), lambda: evaluate(incumbent)
    )
    parameters = {**PARAMETERS, "neighbours": neighbours, "cutoff": cutoff}
    write_model_card(spark, _model_dir(registry, version), parameters, metrics)

    promoted = incumbent is None or (metrics["ndcg"] or 0) > (
        incumbent_metrics["ndcg"] or 0
    )
    entry = {
        "version": version,
        "trained_until": cutoff,
        **metrics,
        "incumbent_ndcg": incumbent_metrics["ndcg"],
        "promoted": promoted,
        "serving_version": version if promoted else incumbent,
    }
    columns = (
        F.lit(entry[f.name]).cast(f.dataType).alias(f.name) for f in versions.schema
    )
    versions.append(spark.range(1, numPartitions=1).select(*columns), version)
    logger.info("Recorded recommender %s", entry)
    return versions.read()


def serving_version(spark: SparkSession, registry: str) -> int | None:
    """Return the registry's current serving version, or None if no model has been trained."""
    latest_entry = (
        BatchTable(spark, f"{registry}/versions", _VERSIONS_SCHEMA).read_last().first()
    )
    return latest_entry["serving_version"] if latest_entry else None


def serve_recommendations(events: DataFrame, registry: str, output: str) -> DataFrame:
    """Write ten unseen products for each user in ``events``, using the serving model version."""
    spark = events.sparkSession
    version = serving_version(spark, registry)
    if version is None:
        raise FileNotFoundError(f"no recommender has been trained in {registry}")
    model = TasteModel.load(spark, _model_dir(registry, version))
    history = materialize(summarize(interactions(events)))
    return overwrite_table(model.recommend(history, LIST_LENGTH), output)


def _model_dir(registry: str, version: int) -> str:
    return f"{registry}/models/{version}"


def _train_test_split(
    events: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split user-product pairs into train (first seen before ``cutoff``) and test (next week)."""
    interactions_df = interactions(events).filter(
        is_before("first_time", to_utc(cutoff) + WEEK)
    )
    is_train = is_before("first_time", cutoff)
    # Prevent data leakage: test-period interactions must not increase a training pair's weight.
    pairs = materialize(
        summarize(
            interactions_df.withColumn("weight", F.when(is_train, F.col("weight")))
        )
    )
    return pairs.filter(is_train), pairs.filter(~is_train)


def _evaluate_recommendations(
    recommendations: DataFrame, test_df: DataFrame
) -> dict[str, float | None]:
    return (
        ranking_metrics(recommendations, test_df, [LIST_LENGTH])
        .drop("k")
        .first()
        .asDict()
    )


def personalized_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products to each user who was active before the default cutoff."""
    scratch_dir = create_scratch_folder(spark, "serving")
    events = load_table(spark, data_dir, "user_events")
    return recommend_by_taste(
        events, f"{scratch_dir}/model", f"{scratch_dir}/by_taste", CUTOFF
    )


def recommender_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain at the default cutoff and a week later, and return the registry's version history."""
    events = load_table(spark, data_dir, "user_events")
    registry = create_scratch_folder(spark, "registry")
    retrain_recommender(events, registry, CUTOFF)
    return retrain_recommender(events, registry, CUTOFF + WEEK)
