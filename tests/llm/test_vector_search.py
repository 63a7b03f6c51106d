import math
from operator import mul
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import Broadcast

from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, table
from tillhouse.llm import vector_search
from tillhouse.llm.vector_search import search_top_k, write_approximation_file
from tillhouse.sources.scratch import create_scratch_folder


def create_vectors_df(spark, rows, element_type):
    return add_conflicting_columns(
        table(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def build_test_index(vectors_df, **options):
    path = f"{create_scratch_folder(vectors_df.sparkSession, 'index')}/blocks"
    write_approximation_file(vectors_df, path, **options)
    return path


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("bits, broadcast_components", [(1, 1 << 20), (6, 150)])
def test_results_match_brute_force_with_ties_and_duplicates(
    spark, bits, broadcast_components
):
    points = np.random.default_rng(bits).integers(-4, 5, (600, 8))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index_path = build_test_index(
        create_vectors_df(spark, rows, "int"), bits=bits, block_components=2048
    )
    queries_df = create_vectors_df(spark, rows[::20], "int")
    result_df = search_top_k(
        index_path, queries_df, 5, broadcast_components=broadcast_components
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::20], rows, 5))


def test_skips_invalid_rows_and_returns_all_matches_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.5, -2.0]),
        (2, [0.5]),
        (3, []),
        (4, [1e30, 0.0, 3.0]),
        (2, [0.5]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows, "double")
    result_df = search_top_k(build_test_index(vectors_df), vectors_df, 9)
    assert_same_rows(result_df, brute_force_top_k(valid_rows[:4], valid_rows, 9))


def test_pruning_skips_most_exact_vector_reads():
    vectors = np.random.default_rng(0).normal(size=(2000, 16))
    scores, read_counts = vectors[:10] @ vectors.T, []

    class ReadTrackingList(list):
        def __getitem__(self, indices):
            read_counts.append(indices.size)
            return vectors[indices]

    lower_bounds = np.full(10, -np.inf)
    _, indices, _ = vector_search._find_block_top_k(
        vectors[:10], ReadTrackingList(vectors), scores + 1, lower_bounds, 3
    )
    assert indices.tolist() == np.argsort(-scores)[:, :3].ravel().tolist()
    assert sum(read_counts) < scores.size / 50


def test_destroys_broadcast_for_each_query_batch(spark):
    vectors_df = create_vectors_df(spark, [(n, [n, 1]) for n in range(8)], "int")
    sc = spark.sparkContext
    with (
        patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy,
        patch.object(
            Broadcast, "destroy", autospec=True, side_effect=Broadcast.destroy
        ) as destroy_spy,
    ):
        result_df = search_top_k(
            build_test_index(vectors_df), vectors_df, 1, broadcast_components=12
        )
    assert broadcast_spy.call_count == destroy_spy.call_count == 2
    assert result_df.count() == 8


def test_handles_empty_index_or_queries(spark):
    vectors_df = create_vectors_df(spark, [(1, [1])], "int")
    empty_df = create_vectors_df(spark, [], "int")
    assert search_top_k(build_test_index(empty_df), vectors_df, 5).collect() == []
    assert search_top_k(build_test_index(vectors_df), empty_df, 5).collect() == []
