"""Weighted PageRank."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, translated
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import cached, materialize

LINKS_PER_SHARD = 100_000

_SHARD_KEYS = ["number", "shard"]


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from (``source``, ``target``, ``weight``) edges.

    Scores start uniform and sum to 1; dangling nodes distribute their score evenly over all nodes.
    Each score is therefore the sum of its incoming contributions plus a uniform base score that
    restores the total to 1. Each iteration runs one join and one write, which also observes the
    total contribution. Edges are partitioned once by source, with high-degree nodes split across
    shards, so the join only shuffles the scores.
    """
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    node_ids = materialize(nodes.withColumn("number", F.monotonically_increasing_id()))
    node_count = node_ids.count()
    if not node_count:
        return node_ids.select("node", F.lit(0.0).alias("score"))

    num_partitions = shuffle_partitions(edges.sparkSession)
    links = _index_edges(edges, node_ids).repartition(num_partitions, *_SHARD_KEYS)
    with cached(links.sortWithinPartitions(*_SHARD_KEYS)) as links:
        scores = links.filter(F.col("shards").isNotNull())
        scores = scores.select("number", "shards", F.lit(1 / node_count).alias("score"))
        for _ in range(iterations):
            observation = Observation()
            contributions = _inflows(links, scores, damping)
            contributions = materialize(
                contributions.observe(observation, F.sum("inflow").alias("total"))
            )
            base_score = (1 - observation.get["total"]) / node_count
            scores = contributions.select(
                "number", "shards", (F.col("inflow") + base_score).alias("score")
            )
    return node_ids.join(scores, "number").select("node", "score")


def _inflows(links: DataFrame, scores: DataFrame, damping: float) -> DataFrame:
    shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    scored_links = links.join(
        scores.select("number", "score", shard), _SHARD_KEYS, "left"
    )
    return scored_links.groupBy(F.col("target").alias("number")).agg(
        F.max("shards").alias("shards"),
        (damping * F.sum(F.col("score") * F.col("share"))).alias("inflow"),
    )


def _index_edges(edges: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Map edges to source ID (``number``), ``shard``, ``target`` ID and weight ``share``."""
    outgoing_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("outflow"),
        F.ceil(F.count("*") / LINKS_PER_SHARD).alias("shards"),
    )
    sources = node_ids.withColumnRenamed("node", "source").join(
        outgoing_stats, "source", "left"
    )
    sources = materialize(sources.fillna(1, ["shards"]))
    links = skew_join(edges, sources, ["source"]).select(
        "number",
        F.pmod(F.xxhash64("target"), "shards").alias("shard"),
        "target",
        (F.col("weight") / F.col("outflow")).alias("share"),
    )
    # Zero-weight self-loops keep every node and its shard count in each iteration's output.
    self_loops = sources.select("number", "shards").withColumns(
        {"shard": F.lit(0), "target": F.col("number"), "share": F.lit(0.0)}
    )
    links = translated(links, node_ids, "target")
    return materialize(links.unionByName(self_loops, allowMissingColumns=True))
