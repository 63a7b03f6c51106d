import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan, settings, table
from tillhouse.operators.joins import null_safe_anti_join, salted_join, skew_join
from tillhouse.sources.scratch import materialize

# Lower the thresholds so Spark treats a small input as skewed and too large to broadcast.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "48",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    facts_df = table(
        spark, [("a", 1), ("a", 1), ("", 2), (None, 3), ("c", 4)], "key string, n int"
    )
    lookup_df = table(
        spark, [("a", 5), ("a", 6), (None, 7), ("d", 8)], "key string, m int"
    )
    assert_same_rows(
        skew_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000).alias("key")
    facts_df = spark.range(200_000, numPartitions=8).select("id", key)
    lookup_df = spark.range(8_000).groupBy((F.col("id") % 4_000).alias("key")).count()
    with settings(spark, LARGE_CLUSTER_CONF):
        totals_df = (
            skew_join(facts_df, lookup_df, ["key"], how)
            .groupBy("key")
            .agg(F.sum(F.hash("*")))
        )
        assert "skew=true" in get_executed_plan(totals_df)


def test_salted_join_distributes_hot_key_and_matches_regular_join(spark):
    left_df = spark.range(400).select(F.least("id", F.lit(2)).alias("key"), "id")
    right_df = spark.range(10).select(
        F.least("id", F.lit(2)).alias("key"), F.col("id").alias("other")
    )
    joined_df = salted_join(left_df, right_df, ["key"], F.col("id"), tile_rows=10)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 1 / 3


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    left_df = table(
        spark, [(None, 1), ("", 1), ("a", None), ("a", 0)], "a string, b int"
    )
    right_df = table(spark, [(None, 1), (None, 1), ("a", 0)], "a string, b int")
    assert_same_rows(
        null_safe_anti_join(left_df, right_df, ["a", "b"]), [("", 1), ("a", None)]
    )


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_skew_join_pushes_down_null_key_filter(spark, how):
    facts_df = materialize(table(spark, [("a", 1), (None, 2)], "key string, n int"))
    plan = get_executed_plan(
        skew_join(facts_df, table(spark, [("a",)], "key string"), ["key"], how)
    )
    assert "PushedFilters: [IsNotNull(key)]" in plan
