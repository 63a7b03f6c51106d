"""Approximate nearest neighbour search by cosine similarity, tuned to a target recall."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import top_k
from tillhouse.operators.reshape import create_empty_df, union_all
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize

_SAMPLE_ROWS = 65_536
_MAX_CENTROIDS = 4096
_KMEANS_ITERATIONS = 8
_MIN_NPROBE = 16
_ROWS_PER_SHARD = 200_000
_QUERY_BATCH_ROWS = 256


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int,
    min_recall: float = 0.95,
    chunk_rows: int = 1024,
    recall_sample_rows: int = 500,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each (``id``, ``vector``) row.

    Returns ``id``, ``rank``, ``other_id`` and the exact cosine ``similarity``.

    Uses an inverted file (IVF) index. Centroids are fitted by k-means on at most 65,536 vectors,
    each vector is assigned to its nearest centroid, and large cells are split into chunks. A query
    probes the chunks with the nearest centroids and is sent once to each task holding any of them.

    One brute-force scan finds the exact neighbours of ``recall_sample_rows`` vectors. The number of
    chunks to probe is chosen to achieve ``min_recall`` on that sample, so recall does not degrade
    as the table grows. Queries with too few results are retried with more chunks, so every row gets
    ``k`` neighbours if that many exist.
    """
    spark = vectors.sparkSession
    id_type = dict(vectors.dtypes)["id"]
    vectors = materialize(
        vectors.select("id", "vector").repartition(shuffle_partitions(spark))
    )
    num_vectors = vectors.count()
    if num_vectors < 2:
        return create_empty_df(
            spark, f"id {id_type}, rank int, other_id {id_type}, similarity double"
        )

    index_df, centroids = _build_ivf_index(
        vectors, _fit_centroids(vectors, num_vectors, chunk_rows), chunk_rows
    )
    nprobe = max(
        _estimate_nprobe(index_df, centroids, k, min_recall, recall_sample_rows),
        _MIN_NPROBE,
    )
    num_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_vectors / _ROWS_PER_SHARD)
    )
    pending_queries, results = vectors, []
    while True:
        candidates = _search_index(
            pending_queries, index_df, centroids, k, nprobe, num_shards
        )
        neighbours = materialize(
            top_k(candidates, ["id"], [F.desc("similarity"), "other_id"], k)
        )
        completed_queries = neighbours.where(F.col("rank") == k)
        pending_queries = pending_queries.join(completed_queries, "id", "left_anti")
        if nprobe >= len(centroids) or pending_queries.isEmpty():
            return union_all([*results, neighbours]).select(
                "id", "rank", "other_id", "similarity"
            )
        results.append(neighbours.join(completed_queries, "id", "left_semi"))
        nprobe *= 2


# Functions that run on executors are nested so that they are pickled by value and executors only
# need numpy and pandas installed.


def _make_l2_normalizer() -> Callable[[pd.Series | np.ndarray], np.ndarray]:
    def normalize(vectors: pd.Series | np.ndarray) -> np.ndarray:
        points = np.array(list(vectors), np.float64)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        return points / np.maximum(norms, np.finfo(float).tiny)

    return normalize


def _fit_centroids(vectors: DataFrame, num_vectors: int, chunk_rows: int) -> np.ndarray:
    """Fit L2-normalized k-means centroids, roughly one per ``chunk_rows`` vectors."""
    normalize = _make_l2_normalizer()
    is_sampled = F.pmod(F.hash("id"), F.lit(math.ceil(num_vectors / _SAMPLE_ROWS))) == 0
    sample = vectors.where(is_sampled).orderBy(F.hash("id"), "id").limit(_SAMPLE_ROWS)
    points = normalize(sample.toArrow()["vector"].to_pandas())
    centroids = points[: min(math.ceil(num_vectors / chunk_rows), _MAX_CENTROIDS)]
    batches = np.array_split(points, math.ceil(len(points) / _QUERY_BATCH_ROWS))
    for _ in range(_KMEANS_ITERATIONS):
        cell_ids = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        centroids = normalize(pd.DataFrame(points).groupby(cell_ids).sum().to_numpy())
    return centroids


def _build_ivf_index(
    vectors: DataFrame, centroids: np.ndarray, chunk_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the vectors with their assigned ``chunk``, and the centroid of each chunk."""
    normalize = _make_l2_normalizer()
    sub_batch_rows = _QUERY_BATCH_ROWS

    @F.pandas_udf("int")
    def find_nearest_centroid(batch: pd.Series) -> pd.Series:
        sub_batches = np.array_split(
            normalize(batch), math.ceil(len(batch) / sub_batch_rows)
        )
        return pd.Series(
            np.concatenate(
                [(points @ centroids.T).argmax(axis=1) for points in sub_batches]
            )
        )

    assigned_df = materialize(
        vectors.withColumn("cell", find_nearest_centroid("vector"))
    )
    cell_ids, cell_sizes = np.array(
        sorted(assigned_df.groupBy("cell").count().collect())
    ).T
    num_chunks = np.ceil(cell_sizes / (2 * chunk_rows)).astype(np.int64)
    chunk_layout = vectors.sparkSession.createDataFrame(
        pd.DataFrame(
            {
                "cell": cell_ids,
                "parts": num_chunks,
                "first": num_chunks.cumsum() - num_chunks,
            }
        )
    )
    chunk = (
        (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).cast("int").alias("chunk")
    )
    index_df = assigned_df.join(F.broadcast(chunk_layout), "cell").select(
        "id", "vector", chunk
    )
    return materialize(index_df), centroids[cell_ids.repeat(num_chunks)]


def _estimate_nprobe(
    index_df: DataFrame,
    centroids: np.ndarray,
    k: int,
    min_recall: float,
    recall_sample_rows: int,
) -> int:
    """Estimate how many chunks to probe to achieve ``min_recall`` on a sample of queries."""
    normalize = _make_l2_normalizer()
    sample_queries = (
        index_df.orderBy(F.xxhash64("id")).limit(recall_sample_rows).toPandas()
    )
    query_ids = sample_queries["id"].to_numpy()
    query_vectors = normalize(sample_queries["vector"])

    def find_exact_neighbours(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        chunk_ranks = np.argsort(
            -query_vectors @ centroids.T, axis=1, kind="stable"
        ).argsort(axis=1)
        for batch in batches:
            cosines = query_vectors @ normalize(batch["vector"]).T
            self_idx = pd.Index(query_ids).get_indexer(batch["id"])
            cosines[self_idx[self_idx >= 0], self_idx >= 0] = -np.inf
            batch_k = min(k, len(batch))
            rows = np.arange(len(query_ids)).repeat(batch_k)
            columns = np.argpartition(cosines, -batch_k, axis=1)[:, -batch_k:].ravel()
            nprobe = chunk_ranks[rows, batch["chunk"].to_numpy()[columns]] + 1
            yield pd.DataFrame(
                {"probe": rows, "cosine": cosines[rows, columns], "reach": nprobe}
            )

    candidates = index_df.mapInPandas(
        find_exact_neighbours, "probe long, cosine double, reach long"
    )
    candidates = candidates.where(F.col("cosine") > -np.inf)
    exact_neighbours = top_k(candidates, ["probe"], [F.desc("cosine"), "reach"], k)
    required_nprobes = sorted(row["reach"] for row in exact_neighbours.collect())
    return required_nprobes[max(math.ceil(min_recall * len(required_nprobes)) - 1, 0)]


def _search_index(
    query_df: DataFrame,
    index_df: DataFrame,
    centroids: np.ndarray,
    k: int,
    nprobe: int,
    num_shards: int,
) -> DataFrame:
    """Return each query's top candidates per shard as ``id``, ``other_id`` and ``similarity``."""
    id_type = dict(index_df.dtypes)["id"]
    normalize = _make_l2_normalizer()
    sub_batch_rows = _QUERY_BATCH_ROWS

    @F.pandas_udf("array<int>")
    def find_nearest_chunks(batch: pd.Series) -> pd.Series:
        sub_batches = np.array_split(
            normalize(batch), math.ceil(len(batch) / sub_batch_rows)
        )
        rankings = (
            np.argsort(-points @ centroids.T, axis=1, kind="stable")
            for points in sub_batches
        )
        return pd.Series(
            [
                row
                for ranking in rankings
                for row in ranking[:, :nprobe].astype(np.int32)
            ]
        )

    def search_batch(
        queries: pd.DataFrame, vector_ids: np.ndarray, chunks: dict
    ) -> pd.DataFrame:
        query_vectors = normalize(queries["vector"])
        probed_chunks = np.concatenate(queries["chunks"].to_numpy())
        query_idx = np.arange(len(query_vectors)).repeat(queries["chunks"].map(len))
        # Keep k + 1 candidates because a query can match itself.
        top_scores = np.full((len(query_vectors), k + 1), -np.inf)
        neighbour_idx = np.zeros(top_scores.shape, np.int64)
        for chunk, positions in (
            pd.Series(probed_chunks).groupby(probed_chunks).indices.items()
        ):
            if chunk not in chunks:
                continue
            vector_idx, chunk_vectors = chunks[chunk]
            for rows in np.array_split(
                query_idx[positions], math.ceil(len(positions) / sub_batch_rows)
            ):
                cosines = query_vectors[rows] @ chunk_vectors.T
                while len(rows):
                    local_rows = np.arange(len(rows))
                    best_idx = cosines.argmax(axis=1)
                    candidate_scores = cosines[local_rows, best_idx]
                    worst_idx = top_scores[rows].argmin(axis=1)
                    cosines[local_rows, best_idx] = -np.inf
                    is_better = candidate_scores > top_scores[rows, worst_idx]
                    rows = rows[is_better]
                    cosines = cosines[is_better]
                    top_scores[rows, worst_idx[is_better]] = candidate_scores[is_better]
                    neighbour_idx[rows, worst_idx[is_better]] = vector_idx[
                        best_idx[is_better]
                    ]
        rows, columns = np.nonzero(top_scores > -np.inf)
        return pd.DataFrame(
            {
                "id": queries["id"].to_numpy()[rows],
                "other_id": vector_ids[neighbour_idx[rows, columns]],
                "similarity": top_scores[rows, columns].clip(-1, 1),
            }
        )

    def search_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index_batches, chunks = [], None
        for batch in batches:
            queries = batch[batch["asks"]]
            if chunks is None:
                index_batches.append(batch[~batch["asks"]])
                if queries.empty:
                    continue
                shard = pd.concat(index_batches, ignore_index=True)
                vector_ids = shard["id"].to_numpy()
                chunks = {
                    chunk: (rows.index.to_numpy(), normalize(rows["vector"]))
                    for chunk, rows in shard.groupby("chunk")
                }
            yield search_batch(queries, vector_ids, chunks)

    target_shards = F.array_distinct(
        F.transform("chunks", lambda chunk: chunk % num_shards)
    )
    shard_chunks = F.filter(
        "chunks", lambda chunk: chunk % num_shards == F.col("shard")
    )
    sharded_queries = (
        query_df.withColumn(
            "chunks", find_nearest_chunks.asNondeterministic()("vector")
        )
        .withColumn("shard", F.explode(target_shards))
        .withColumns({"chunks": shard_chunks, "asks": F.lit(True)})
    )
    sharded_index = index_df.withColumns(
        {"shard": F.col("chunk") % num_shards, "asks": F.lit(False)}
    )
    # Each task holds only its shard's chunks in memory and streams the queries in batches.
    return (
        sharded_index.unionByName(sharded_queries, allowMissingColumns=True)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("asks", "id")
        .mapInPandas(
            search_shard, f"id {id_type}, other_id {id_type}, similarity double"
        )
        .where(F.col("id") != F.col("other_id"))
    )
