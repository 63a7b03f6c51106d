"""Offline evaluation of recommendations against held-out user activity."""

import math
from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import WEEK, is_before, to_utc
from tillhouse.operators.ordering import numbered
from tillhouse.operators.reshape import build_struct
from tillhouse.plans.behaviour.actions import USER_AND_PRODUCT, product_actions
from tillhouse.plans.periods import CUTOFF
from tillhouse.plans.recommendations.popularity import first_unseen
from tillhouse.schemas import PURCHASE
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import load_table

K_VALUES = (1, 5, 10)


def ranking_metrics(
    recommendations: DataFrame,
    ground_truth: DataFrame,
    k_values: Sequence[int] = K_VALUES,
) -> DataFrame:
    """Compute precision, recall, hit rate and NDCG at each ``k`` in ``k_values``.

    ``ground_truth`` holds the distinct relevant user-product pairs. The metrics are averaged over
    all of its users, including those without recommendations.
    """
    rank = F.col("rank")
    hits = (
        recommendations.join(ground_truth, USER_AND_PRODUCT, "left_semi")
        .groupBy("user_id")
        .agg(
            *(F.count_if(rank <= k).alias(f"hits_{k}") for k in k_values),
            *(
                F.sum(F.when(rank <= k, 1 / F.log2(rank + 1))).alias(f"gain_{k}")
                for k in k_values
            ),
        )
    )
    user_stats = (
        ground_truth.groupBy("user_id").count().join(hits, "user_id", "left").fillna(0)
    )

    ideal_dcg = F.lit(
        list(accumulate(1 / math.log2(i + 2) for i in range(max(k_values))))
    )
    metrics = [
        build_struct(
            k=F.lit(k),
            users=F.count("*"),
            precision=F.avg(F.col(f"hits_{k}") / k),
            recall=F.avg(F.col(f"hits_{k}") / F.col("count")),
            hit_rate=F.avg(F.sign(f"hits_{k}")),
            ndcg=F.avg(
                F.col(f"gain_{k}") / ideal_dcg[F.least(F.col("count"), F.lit(k)) - 1]
            ),
        )
        for k in k_values
    ]
    return user_stats.agg(F.array(*metrics).alias("metrics")).select(
        F.inline("metrics")
    )


def evaluate_popularity(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Evaluate a popularity ranking of purchases before ``cutoff`` on the next week's purchases."""
    purchases = product_actions(events, PURCHASE).filter(
        is_before("event_time", to_utc(cutoff) + WEEK)
    )
    is_train = is_before(F.min("event_time"), cutoff).alias("known")
    pairs = materialize(purchases.groupBy(*USER_AND_PRODUCT).agg(is_train))
    train_df = pairs.filter("known")
    test_df = pairs.filter(~F.col("known"))

    ranking = numbered(
        train_df.groupBy("product_id").count(), [F.desc("count"), "product_id"], "place"
    )
    test_users = test_df.select("user_id").distinct()
    return ranking_metrics(
        first_unseen(test_users, ranking, train_df, max(K_VALUES)), test_df
    )


def recommendation_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline metrics for the popularity recommender on the held-out week."""
    return evaluate_popularity(load_table(spark, data_dir, "user_events"), CUTOFF)
