"""Exact top-k search by inner product over a vector-approximation file (Weber et al., 1998).

The index stores a few bits per component, which identify the vector's quantisation cell, separately
from the exact vectors. The first pass reads only the cells and computes lower and upper bounds on
every score. This gives each query a threshold for its kth result and the candidate blocks that
could reach it. The second pass reranks those blocks using the exact vectors, in descending order of
upper bound, until no remaining bound can beat the kth best score. Since distance is the negated
score, this is equivalent to ordering by the lower bound on distance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.llm.arrays import concat_ranges
from tillhouse.llm.tasks import (
    Columns,
    to_list_array,
    map_batches,
    materialize_and_clean_shuffle,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import top_k
from tillhouse.sources.scratch import create_scratch_folder, short_lived_scratch

# Limits on the queries scored against a block at once, and on the vectors each reads per step.
_QUERY_BATCH_SIZE = 128
_MAX_STEP_SIZE = 64

# Minimum vector length assumed when sizing blocks, which also caps the rows per block.
_MIN_DIMENSIONS = 32

# Keep row groups small: readers decode a whole row group at once, and each row is an entire block.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_approximation_file(
    vectors: DataFrame,
    path: str,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    bits: int = 6,
    block_components: int = 1 << 18,
) -> None:
    """Write a vector index to a new folder, in blocks of about ``block_components`` values.

    Each row is a ``block`` of vectors with their ``ids``, per-dimension cell boundaries
    (``marks``), bit-packed ``cells`` and ``exact`` components. Cells are equal-frequency bins
    within a block. Integer vectors stay integers, and their scores must fit in 64 bits. Rows with a
    null id or vector, or a null or non-finite component, are dropped. Other columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number takes 1 to 8 bits")
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    types = dict(valid_vectors.dtypes)
    schema = f"ids array<{types['id']}>, bits int, marks binary, cells binary, exact "
    quantise_fn = partial(_quantise, bits, block_components)
    blocks = map_batches(valid_vectors, quantise_fn, schema + types["vector"])
    blocks_with_ids = blocks.withColumn("block", F.monotonically_increasing_id())
    blocks_with_ids.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)


def search_top_k(
    path: str,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    broadcast_components: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` by inner product: ``query_id``, ``rank``, id and ``score``.

    ``path`` is the candidate index written by ``write_approximation_file``. Ties are broken by the
    smaller id, and all candidates are returned if there are fewer than ``k``. Shorter vectors are
    zero-padded. Invalid queries are dropped by the same rules as invalid vectors. Queries are
    deduplicated, duplicate candidates are ranked separately, and either side may be empty. Queries
    are broadcast in batches of about ``broadcast_components`` values.
    """
    spark = queries.sparkSession
    blocks = spark.read.parquet(path)
    valid_queries = materialize_and_clean_shuffle(
        _filter_valid_vectors(queries, id_column, vector_column).distinct()
    )
    total_size = valid_queries.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    num_batches = math.ceil(total_size / broadcast_components)
    results_path = create_scratch_folder(spark, "neighbours")
    for i in range(num_batches):
        batch = valid_queries.filter(
            F.pmod(F.xxhash64("id", "vector"), F.lit(num_batches)) == i
        )
        ids, vectors = batch.toArrow().columns
        matrix = _to_matrix(vectors.combine_chunks())
        shared = spark.sparkContext.broadcast(
            _QueryBatch(ids.to_numpy(), matrix, k, skip_own_id)
        )
        with short_lived_scratch(spark):
            matches = _search_batch(blocks, shared, dict(valid_queries.dtypes), k)
            matches.write.parquet(results_path, mode="append")
        shared.destroy()
    return (
        spark.read.schema(matches.schema)
        .parquet(results_path)
        .withColumnRenamed("id", id_column)
    )


@dataclass(frozen=True)
class _QueryBatch:
    ids: np.ndarray
    points: np.ndarray
    k: int
    skip_own_id: bool


class _QuantisedBlock:
    """A block of quantised vectors, each approximated by the bounding box of its cell."""

    def __init__(self, block: pa.StructScalar):
        self.ids = block["ids"].values.to_numpy(zero_copy_only=False)
        bits = block["bits"].as_py()
        edges = np.frombuffer(block["marks"].as_py(), "<f8").reshape(-1, 2**bits + 1)
        planes = np.unpackbits(np.frombuffer(block["cells"].as_py(), np.uint8))
        self.dimensions = len(edges)
        planes = planes[: bits * len(edges) * len(self.ids)].reshape(
            bits, -1, len(self.ids)
        )
        cells = sum(plane << bit for bit, plane in enumerate(planes)).astype(np.int64)
        low = np.take_along_axis(edges, cells, 1)
        high = np.take_along_axis(edges, cells + 1, 1)
        self._centres = (low + high) / 2
        # Add a small margin so that rounding error never tightens a bound.
        self._radii = (high - low) / 2 + 1e-12 * (np.abs(low) + np.abs(high))

    def bounds(
        self, queries: _QueryBatch, query_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each vector's score for the selected queries."""
        query_matrix = _pad_or_truncate(
            queries.points[query_idx], self.dimensions
        ).astype(np.float64)
        centre = query_matrix @ self._centres
        radius = np.abs(query_matrix) @ self._radii
        if queries.skip_own_id:
            centre[queries.ids[query_idx, None] == self.ids] = -np.inf
        return centre - radius, centre + radius


def _search_batch(
    blocks: DataFrame, shared: Broadcast, query_types: dict[str, str], k: int
) -> DataFrame:
    schema = "query long, block long, best_possible double, assured array<double>"
    candidates = materialize_and_clean_shuffle(
        map_batches(
            blocks.drop("exact"), partial(_find_candidate_blocks, shared), schema
        )
    )
    lower_bounds = candidates.select("query", F.explode("assured").alias("floor"))
    thresholds = top_k(lower_bounds, ["query"], [F.desc("floor")], k).filter(
        F.col("rank") == k
    )
    block_queries = (
        skew_join(candidates.drop("assured"), thresholds, ["query"], "left")
        .withColumn("floor", F.coalesce("floor", F.lit(-math.inf)))
        .filter(F.col("best_possible") >= F.col("floor"))
        .groupBy("block")
        .agg(F.collect_list(F.struct("query", "floor")).alias("visitors"))
    )

    is_integral = (
        query_types["vector"] == dict(blocks.dtypes)["exact"] == "array<bigint>"
    )
    schema = (
        f"query long, query_id {query_types['id']},"
        f" id {blocks.schema['ids'].dataType.elementType.simpleString()},"
        f" score {'long' if is_integral else 'double'}"
    )
    scored = map_batches(
        blocks.join(block_queries, "block"), partial(_rerank_candidates, shared), schema
    )
    ranked = top_k(scored, ["query"], [F.desc("score"), "id"], k)
    return ranked.select("query_id", "rank", "id", "score")


def _quantise(
    bits: int, components: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        max_dimensions = (
            batch["vector"].value_lengths().to_numpy().max(initial=_MIN_DIMENSIONS)
        )
        rows_per_block = math.ceil(components / max_dimensions)
        for start in range(0, len(batch), rows_per_block):
            block = batch.slice(start, rows_per_block).sort_by("id")
            matrix = _to_matrix(block["vector"])
            ranks = (
                np.linspace(0, len(matrix) - 1, 2**bits + 1).round().astype(np.int64)
            )
            edges = np.sort(matrix, axis=0)[ranks].T
            cells = [
                np.searchsorted(row[1:-1], column)
                for row, column in zip(edges, matrix.T)
            ]
            planes = [np.array(cells, np.uint8) >> bit & 1 for bit in range(bits)]
            yield {
                "ids": to_list_array(block["id"], np.array([0, len(matrix)])),
                "bits": [bits],
                "marks": [edges.astype("<f8").tobytes()],
                "cells": [np.packbits(planes).tobytes()],
                "exact": to_list_array(matrix.ravel(), np.array([0, matrix.size])),
            }


def _find_candidate_blocks(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield candidate blocks per query, pruning by the kth best lower bound seen in this task."""
    queries = shared.value
    best_lower = np.full((len(queries.ids), queries.k), -np.inf)
    for block in _iter_rows(batches):
        quantised = _QuantisedBlock(block)
        for query_idx in _iter_query_batches(len(best_lower)):
            lower, upper = quantised.bounds(queries, query_idx)
            block_lower = _top_k_values(lower, queries.k)
            max_upper = upper.max(axis=1)
            best_lower[query_idx] = _top_k_values(
                np.hstack([best_lower[query_idx], block_lower]), queries.k
            )
            selected = np.flatnonzero(max_upper >= best_lower[query_idx].min(axis=1))
            offsets = block_lower.shape[1] * np.arange(len(selected) + 1)
            yield {
                "query": query_idx[selected],
                "block": np.full(len(selected), block["block"].as_py()),
                "best_possible": max_upper[selected],
                "assured": to_list_array(block_lower[selected].ravel(), offsets),
            }


def _rerank_candidates(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    queries = shared.value
    for block in _iter_rows(batches):
        quantised = _QuantisedBlock(block)
        vectors = (
            block["exact"]
            .values.to_numpy()
            .reshape(len(quantised.ids), quantised.dimensions)
        )
        block_queries, thresholds = (
            field.to_numpy() for field in block["visitors"].values.flatten()
        )
        for batch_idx in _iter_query_batches(len(block_queries)):
            query_idx = block_queries[batch_idx]
            query_matrix = _pad_or_truncate(
                queries.points[query_idx], quantised.dimensions
            )
            upper = quantised.bounds(queries, query_idx)[1]
            query_pos, rows, scores = _find_block_top_k(
                query_matrix, vectors, upper, thresholds[batch_idx], queries.k
            )
            yield {
                "query": query_idx[query_pos],
                "query_id": queries.ids[query_idx[query_pos]],
                "id": quantised.ids[rows],
                "score": scores,
            }


def _find_block_top_k(
    query_matrix: np.ndarray,
    vectors: np.ndarray,
    upper: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, row, score) for each query's top ``k`` rows that meet its threshold."""
    order = np.argsort(-upper, axis=1)
    top_scores = np.repeat(thresholds[:, None], k, axis=1)
    matches = []
    active = np.arange(len(query_matrix))
    offset = 0
    step = k
    while len(active):
        rows = order[active, offset : offset + step]
        scores = np.einsum("qd,qrd->qr", query_matrix[active], vectors[rows])
        eligible = upper[active[:, None], rows] > -np.inf
        top_scores[active] = _top_k_values(
            np.hstack([top_scores[active], np.where(eligible, scores, -np.inf)]), k
        )
        kth_score = top_scores[active].min(axis=1)
        query_pos, row_pos = np.nonzero(eligible & (scores >= kth_score[:, None]))
        matches.append(
            (active[query_pos], rows[query_pos, row_pos], scores[query_pos, row_pos])
        )
        offset = offset + step
        step = min(2 * step, _MAX_STEP_SIZE)
        if offset >= len(vectors):
            break
        active = active[upper[active, order[active, offset]] >= kth_score]

    query_pos, rows, scores = map(np.concatenate, zip(*matches))
    ranking = np.lexsort((rows, -scores, query_pos))
    top_idx = ranking[
        np.arange(len(query_pos))
        - np.searchsorted(query_pos[ranking], query_pos[ranking])
        < k
    ]
    return query_pos[top_idx], rows[top_idx], scores[top_idx]


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_integral = isinstance(
        df.schema[vector_column].dataType.elementType, IntegralType
    )
    vector = F.col(vector_column).cast(
        "array<long>" if is_integral else "array<double>"
    )
    projected = df.select(F.col(id_column).alias("id"), vector.alias("vector"))
    all_finite = F.forall(
        "vector", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return projected.filter(F.col("id").isNotNull() & all_finite)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), values.dtype)
    matrix.ravel()[
        concat_ranges(np.arange(len(sizes)) * matrix.shape[1], sizes)
    ] = values
    return matrix


def _pad_or_truncate(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    return np.pad(
        matrix[:, :dimensions], ((0, 0), (0, max(dimensions - matrix.shape[1], 0)))
    )


def _top_k_values(values: np.ndarray, k: int) -> np.ndarray:
    return values if values.shape[1] <= k else np.partition(values, -k, axis=1)[:, -k:]


def _iter_query_batches(num_queries: int) -> Iterator[np.ndarray]:
    for start in range(0, num_queries, _QUERY_BATCH_SIZE):
        yield np.arange(start, min(start + _QUERY_BATCH_SIZE, num_queries))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()
