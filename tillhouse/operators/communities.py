"""Community detection on weighted graphs by modularity optimisation."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, translated
from tillhouse.operators.reshape import symmetrize_pairs
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import cached, materialize

EDGES_PER_SHARD = 100_000

_SHARD_KEYS = ["target", "shard"]


def find_communities(edges: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Return each ``node`` with the ``smallest`` node and the ``size`` of its community.

    Edges have a ``source``, a different ``target`` and an integer ``weight``; direction is ignored.
    This is the Louvain method (Blondel et al., 2008) with parallel moves. In each sweep, half of
    the nodes move to the community with the highest modularity gain. They are selected by hash so
    that neighbours do not just swap communities. Once an iteration over all nodes gains less than
    ``min_gain``, the communities are contracted into the nodes of the next level. This repeats
    until a whole level gains less than ``min_gain``. Moves depend only on integer sums, so the
    result is deterministic.
    """
    # Identify nodes by hash. A collision only puts the two nodes in the same community.
    endpoints = {column: F.xxhash64(column) for column in ("source", "target")}
    graph = _merge_parallel_edges(
        symmetrize_pairs(edges.withColumns(endpoints), *endpoints)
    )
    total_weight = float(graph.agg(F.sum("weight")).first()[0] or 0)

    nodes = edges.select(F.explode(F.array(*endpoints)).alias("node")).distinct()
    labels = nodes.withColumn("community", F.xxhash64("node"))
    for level in count(1):
        level_labels, gain = _move_nodes(graph, total_weight, level, min_gain)
        labels = translated(labels, level_labels, "community")
        if gain < min_gain:
            break
        graph = _merge_parallel_edges(translated(graph, level_labels, *endpoints))

    labels = materialize(labels)
    community_stats = labels.groupBy("community").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return skew_join(labels, community_stats, ["community"]).drop("community")


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )


def _move_nodes(
    graph: DataFrame, total: float, level: int, min_gain: float
) -> tuple[DataFrame, float]:
    """Return each ``node`` with its final ``community``, and the modularity gain over singletons.

    Edges are partitioned by target once, with high-degree targets split across several shards.
    Labels are then shuffled to match that partitioning.
    """
    edges = graph.withColumnRenamed("source", "node")
    degrees = materialize(
        edges.groupBy("node").agg(
            F.sum("weight").alias("degree"),
            F.ceil(F.count("*") / EDGES_PER_SHARD).alias("shards"),
        )
    )
    self_loop_weight = (
        edges.filter("node = target").agg(F.sum("weight")).first()[0] or 0
    )
    targets = degrees.select(F.col("node").alias("target"), "shards")
    sharded = skew_join(edges.filter("node != target"), targets, ["target"]).select(
        *edges.columns, F.pmod(F.hash("node"), "shards").alias("shard")
    )
    links = materialize(skew_join(sharded, degrees, ["node"]))
    links = links.repartition(shuffle_partitions(graph.sparkSession), *_SHARD_KEYS)

    labels = degrees.withColumn("community", F.col("node"))
    initial_modularity = modularity = _compute_modularity(
        links.limit(0), self_loop_weight, labels, total
    )
    with cached(links.sortWithinPartitions(*_SHARD_KEYS)) as links:
        for iteration in count():
            # Both sweeps use the same hash buckets, so every node can move once per iteration.
            bucket, new_labels = (
                F.pmod(F.xxhash64("node", F.lit(level), F.lit(iteration)), F.lit(2)),
                labels,
            )
            for sweep in (0, 1):
                new_labels = materialize(
                    _best_moves(links, new_labels, bucket == sweep, total)
                )
            gain = (
                _compute_modularity(links, self_loop_weight, new_labels, total)
                - modularity
            )
            if gain > 0:
                labels, modularity = new_labels, modularity + gain
            if gain < min_gain:
                return (
                    labels.select("node", "community"),
                    modularity - initial_modularity,
                )


def _join_target_labels(
    links: DataFrame, labels: DataFrame, *columns: str
) -> DataFrame:
    """Join the ``columns`` of each edge's target node without shuffling ``links``."""
    shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    targets = labels.select(F.col("node").alias("target"), shard, *columns)
    return links.join(targets.hint("merge"), _SHARD_KEYS)


def _compute_modularity(
    links: DataFrame, self_loop_weight: int, labels: DataFrame, total: float
) -> float:
    undirected_edges = _join_target_labels(
        links.filter("node < target"), labels, "community"
    )
    internal_edges = skew_join(
        undirected_edges, labels, ["node", "community"], "left_semi"
    )
    coverage = internal_edges.agg(
        F.try_divide(2 * F.zeroifnull(F.sum("weight")) + self_loop_weight, F.lit(total))
    )
    volumes = labels.groupBy("community").agg((F.sum("degree") / total).alias("share"))
    terms = coverage.toDF("term").union(
        volumes.select(-F.col("share") * F.col("share"))
    )
    return round(terms.agg(F.sum("term")).first()[0] or 0, 12)


def _best_moves(
    links: DataFrame, labels: DataFrame, moves: Column, total: float
) -> DataFrame:
    """Relabel each node matching ``moves`` with the best of its current and adjacent communities.

    A node's candidates are evaluated in one task, or in one task per shard for a high-degree node.
    """
    volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
    labels_with_volume = materialize(skew_join(labels, volumes, ["community"]))
    node_columns = ["node", "degree", "shards"]
    salt = F.pmod(F.hash("community"), "shards")
    candidates = (
        _join_target_labels(
            links.filter(moves), labels_with_volume, "community", "volume"
        )
        .drop(*_SHARD_KEYS)
        .unionByName(labels_with_volume.filter(moves), allowMissingColumns=True)
        .withColumn("part", salt)
        .repartition("node", "part")
        .groupBy(*node_columns, "part", "community", "volume")
        .agg(
            F.zeroifnull(F.sum("weight")).alias("pull"),
            F.count_if(F.isnull("weight")).alias("own"),
        )
    )
    volume_without_node = (F.col("volume") - F.col("own") * F.col("degree")).cast(
        "double"
    )
    gain = F.col("pull") * total - F.col("degree") * volume_without_node
    best_per_salt = candidates.groupBy(*node_columns, "part").agg(
        F.max(F.struct(gain, "own", "community")).alias("best")
    )
    new_labels = best_per_salt.groupBy(*node_columns).agg(
        F.max("best")["community"].alias("community")
    )
    return new_labels.unionByName(labels.filter(~moves))
