"""Product embeddings learned from user interactions, and nearest-neighbour search over them."""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, filter_not_null
from tillhouse.operators.nearest_vectors import find_nearest_neighbours
from tillhouse.operators.ordering import running_totals
from tillhouse.operators.reshape import create_empty_df
from tillhouse.plans.behaviour.actions import (
    FUNNEL_STEPS,
    USER_AND_PRODUCT,
    is_event_type,
)
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_table, overwrite_table

_MIN_BLOCKS = 8
_RATINGS_PER_BLOCK = 8_000_000


def train_product_vectors(
    events: DataFrame,
    dimensions: int = 32,
    iterations: int = 10,
    shard_rows: int = 1_000_000,
) -> DataFrame:
    """Train implicit-feedback ALS and return ``product_id``, ``users`` (a count) and ``vector``.

    ALS solves each user and each product in a single task. To limit skew, any with more than
    ``shard_rows`` interactions is split into shards. A product's vector is the mean of its shard
    vectors, weighted by interaction count.
    """
    interactions = filter_not_null(events, *USER_AND_PRODUCT).filter(
        is_event_type(*FUNNEL_STEPS.values())
    )
    pairs = materialize(interactions.select(*USER_AND_PRODUCT).distinct())
    if pairs.isEmpty():
        return create_empty_df(
            events.sparkSession, "product_id string, users bigint, vector array<float>"
        )

    indexes = {id_col: _index(pairs, id_col, shard_rows) for id_col in USER_AND_PRODUCT}
    ratings = pairs.withColumn("rating", F.lit(1.0))
    for id_col, index in indexes.items():
        shard_id = F.col("last") - F.pmod(
            F.xxhash64(F.lit(id_col), *USER_AND_PRODUCT), "shards"
        )
        ratings = skew_join(ratings, index, [id_col]).select(
            *ratings.columns, shard_id.cast("int").alias(f"{id_col}_index")
        )

    ratings = materialize(ratings)
    num_blocks = choose_num_blocks(events.sparkSession, ratings.count())
    model = ALS(
        userCol="user_id_index",
        itemCol="product_id_index",
        implicitPrefs=True,
        rank=dimensions,
        maxIter=iterations,
        alpha=10.0,
        regParam=0.3,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        # Checkpointing lets Spark clean up shuffle files from earlier iterations.
        checkpointInterval=2,
        seed=0,
    ).fit(ratings)
    shard_counts = ratings.groupBy(
        "product_id", F.col("product_id_index").alias("id")
    ).count()
    return merge_shards(shard_counts.join(model.itemFactors, "id"), dimensions)


def choose_num_blocks(spark: SparkSession, num_ratings: int) -> int:
    """Choose an ALS block count at which each block fits in a task.

    The count is kept low because each iteration copies a vector to every block that uses it.
    """
    min_blocks = min(shuffle_partitions(spark), _MIN_BLOCKS)
    return max(min_blocks, math.ceil(num_ratings / _RATINGS_PER_BLOCK))


def merge_shards(shards: DataFrame, dimensions: int) -> DataFrame:
    """Sum ``count`` as ``users`` and take the weighted mean of ``features`` as ``vector``.

    Returns one row per product, with its shards weighted by ``count``.
    """
    weight = F.col("count")
    means = (
        F.sum(weight * F.col("features")[i]) / F.sum(weight) for i in range(dimensions)
    )
    return shards.groupBy("product_id").agg(
        F.sum(weight).alias("users"),
        F.array(*means).cast("array<float>").alias("vector"),
    )


def find_similar_products(
    events: DataFrame, vector_table: str, count: int = 5, min_users: int = 10
) -> DataFrame:
    """Write all product vectors and find nearest neighbours among those meeting ``min_users``."""
    vectors = overwrite_table(train_product_vectors(events), vector_table)
    eligible = vectors.filter(F.col("users") >= min_users).withColumnRenamed(
        "product_id", "id"
    )
    return find_nearest_neighbours(eligible, count).toDF(
        "product_id", "rank", "similar_id", "similarity"
    )


def _index(pairs: DataFrame, id_col: str, shard_rows: int) -> DataFrame:
    """Assign each user or product a range of ``shards`` consecutive ids ending at ``last``."""
    shards_per_key = (
        pairs.groupBy(id_col)
        .count()
        .withColumn("shards", F.ceil(F.col("count") / shard_rows))
    )
    return running_totals(shards_per_key, [], [id_col], {"last": F.col("shards")})


def learned_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each product with at least ten distinct users."""
    vector_table = f"{create_scratch_folder(spark, 'serving')}/product_vectors"
    return find_similar_products(
        load_table(spark, data_dir, "user_events"), vector_table
    )
