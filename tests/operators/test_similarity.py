import random

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_sorted_rows, table
from tillhouse.operators import set_similarity
from tillhouse.operators.nearest_vectors import find_nearest_neighbours
from tillhouse.operators.set_similarity import find_most_similar_sets

VECTOR_SCHEMA = "id int, vector array<double>"


@pytest.fixture(scope="module")
def sets():
    """Return near-duplicate sets sized to cover each indexing strategy, some with a unique token."""
    rng = random.Random(5)
    rows = []
    for set_id in range(500):
        size = rng.choice([0, 1, 1, 2, 3, 6, 6, 6, 14, 24, 25, 40, 50])
        tokens = [str(token) for token in rng.sample(range(size + size // 2 + 2), size)]
        rows.append(
            (set_id, rng.randrange(3), tokens + [f"own {set_id}"] * rng.randint(0, 1))
        )
    return rows


@pytest.mark.parametrize(
    ("threshold", "effort"),
    [
        (0.5, {}),
        (0.5, {"crowded_above": 8, "candidates_per_set": 0}),
        (0.3, {"crowded_above": 0}),
    ],
)
def test_similar_sets_match_brute_force(spark, sets, threshold, effort):
    expected = []
    for set_id, block, tokens in sets:
        scored = sorted(
            (
                -len({*tokens} & {*other_tokens})
                / max(len({*tokens, *other_tokens}), 1),
                other_id,
            )
            for other_id, other_block, other_tokens in sets
            if other_id != set_id and other_block == block
        )
        top_matches = [
            (other_id, -score) for score, other_id in scored if -score >= threshold
        ][:4]
        expected += [
            (set_id, rank, *match) for rank, match in enumerate(top_matches, start=1)
        ]
    sets_df = table(spark, sets, "id int, block int, tokens array<string>")
    assert_same_rows(find_most_similar_sets(sets_df, 4, threshold, **effort), expected)


def test_avoids_all_pairs_comparison_for_many_near_duplicates(spark):
    # Each set has one exact duplicate and the same Jaccard similarity to all remaining sets.
    tokens_expr = "array('a', 'b', 'c', string(id div 2)) AS tokens"
    result_df = find_most_similar_sets(
        spark.range(100_000).selectExpr("id", "0 AS block", tokens_expr), 2, 0.5
    )
    second_rank_counts_df = (
        result_df.filter("rank = 2").groupBy("other_id", "similarity").count()
    )
    assert_same_rows(second_rank_counts_df, [(0, 0.6, 99_998), (2, 0.6, 2)])


@pytest.mark.parametrize("crowded_above", [0, 10_000])
def test_each_task_emits_only_top_matches(spark, monkeypatch, crowded_above):
    candidate_dfs = []
    original_best_matches = set_similarity._best_matches

    def best_matches_spy(*args):
        candidate_dfs.append(original_best_matches(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(set_similarity, "_best_matches", best_matches_spy)
    monkeypatch.setattr(set_similarity, "_TILE_ROWS", 600)
    # All 1,600 sets are distinct and match each other. The most similar share a grid row or column.
    tokens_expr = "array('a', 'b', 'c', 'd', 'row' || (id div 40), 'column' || (id % 40)) AS tokens"
    grid_df = spark.range(1_600).selectExpr("id", "0 AS block", tokens_expr)
    expected = []
    for set_id in range(1_600):
        row, column = divmod(set_id, 40)
        closest = {*range(40 * row, 40 * row + 40), *range(column, 1_600, 40)} - {
            set_id
        }
        expected += [
            (set_id, *match, 5 / 7) for match in enumerate(sorted(closest)[:2], start=1)
        ]
    assert_same_rows(find_most_similar_sets(grid_df, 2, 0.5, crowded_above), expected)
    assert sum(df.count() for df in candidate_dfs) < 20 * 1_600


def test_nearest_neighbours_have_high_recall_and_exact_cosine_similarity(spark):
    rng = np.random.default_rng(6)
    points = np.repeat(rng.normal(size=(100, 16)), 20, axis=0) + rng.normal(
        0, 0.4, (2_000, 16)
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    ground_truth = np.argsort(-cosines, axis=1)[:, 1:6]

    results = collect_sorted_rows(
        find_nearest_neighbours(
            table(spark, enumerate(points.tolist()), VECTOR_SCHEMA), 5, chunk_rows=64
        )
    )
    assert [(query_id, rank) for query_id, rank, _, _ in sorted(results)] == [
        (query_id, rank) for query_id in range(2_000) for rank in range(1, 6)
    ]
    assert all(
        similarity == pytest.approx(cosines[a, b]) for a, _, b, similarity in results
    )
    assert np.mean([b in ground_truth[a] for a, _, b, _ in results]) > 0.9


def test_finds_neighbours_for_duplicate_and_zero_vectors(spark):
    vectors_df = table(
        spark, enumerate([[1.0, 1.0]] * 40 + [[0.0, 0.0]]), VECTOR_SCHEMA
    )
    assert find_nearest_neighbours(vectors_df, 5, chunk_rows=4).count() == 41 * 5
    assert find_nearest_neighbours(vectors_df.filter("id = 0"), 5).count() == 0
