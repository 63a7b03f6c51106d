import math
import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, table
from tillhouse.operators import wide_groups
from tillhouse.operators.cooccurrence import ItemCooccurrence

MEMBERSHIP_SCHEMA = "group int, item int"


@pytest.fixture(scope="module")
def groups():
    """Return narrow and wide groups (over five items), including two identical wide groups."""
    rng = random.Random(4)
    sizes = [*(rng.randint(1, 5) for _ in range(60)), 6, 9, 14, 20]
    return [
        *(rng.sample(range(12 + size), size) for size in sizes),
        range(20, 45),
        range(20, 45),
    ]


def build_cooccurrence(spark, groups, min_shared):
    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    return ItemCooccurrence(
        table(spark, rows, MEMBERSHIP_SCHEMA), min_shared, wide_above=5
    )


def assert_top_neighbors(spark, groups, min_shared, by_cosine):
    support = Counter(item for group in groups for item in group)
    pair_counts = Counter(pair for group in groups for pair in permutations(group, 2))

    def score_pair(a, b):
        return round(
            pair_counts[a, b] / math.sqrt(support[a] * support[b] if by_cosine else 1),
            9,
        )

    expected = []
    for a in support:
        neighbors = sorted(
            (-score_pair(a, b), b) for b in support if pair_counts[a, b] >= min_shared
        )
        expected += [
            (a, rank, b, pair_counts[a, b])
            for rank, (_, b) in enumerate(neighbors[:3], start=1)
        ]
    neighbors_df = build_cooccurrence(spark, groups, min_shared).strongest_partners(
        3, by_cosine
    )
    assert_same_rows(
        neighbors_df.select("a.item", "rank", "b.item", "shared"), expected
    )


@pytest.mark.parametrize(("min_shared", "by_cosine"), [(2, False), (1, True)])
def test_top_neighbors_match_brute_force(spark, groups, min_shared, by_cosine):
    assert_top_neighbors(spark, groups, min_shared, by_cosine)


@pytest.mark.parametrize(
    ("buyers", "min_shared", "by_cosine"), [(20, 1, True), (90, 2, False)]
)
def test_pruning_overlapping_wide_groups_preserves_exact_results(
    spark, monkeypatch, buyers, min_shared, by_cosine
):
    rng = random.Random(buyers)
    row_counts = []
    materialize = wide_groups.materialize

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "probed" in materialized_df.columns:
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(wide_groups, "materialize", materialize_spy)
    groups = [rng.sample(range(600), 150) for _ in range(buyers)] + [(1, 2, 3), (2, 3)]
    assert_top_neighbors(spark, groups, min_shared, by_cosine)
    assert len(row_counts) == 2 and row_counts[-1] < 600**2 / 10


def test_signature_bit_collisions_do_not_drop_neighbors(spark, monkeypatch):
    monkeypatch.setattr(wide_groups, "SIGNATURE_WORDS", 1)
    rng = random.Random(0)
    assert_top_neighbors(
        spark, [rng.sample(range(80), 8) for _ in range(200)], 3, False
    )


def test_pairs_and_triples_match_brute_force(spark, groups):
    cooccurrence = build_cooccurrence(spark, groups, 3)
    pairs_df = cooccurrence.pairs()
    for result_df, item_columns in [
        (pairs_df, "ab"),
        (cooccurrence.triples(pairs_df), "abc"),
    ]:
        counts = Counter(
            items
            for group in groups
            for items in combinations(sorted(group), len(item_columns))
        )
        items = F.sort_array(F.array(*(f"{column}.item" for column in item_columns)))
        assert_same_rows(
            result_df.select(items, "shared"),
            [(list(k), n) for k, n in counts.items() if n >= 3],
        )


def test_huge_groups_are_not_expanded_into_pairs(spark):
    # Enumerating all pairs in these two groups would produce ten billion rows.
    memberships_df = spark.range(200_000).selectExpr(
        "id % 2 AS group", "id div 2 AS item"
    )
    neighbors_df = ItemCooccurrence(memberships_df, 2).strongest_partners(2)
    assert_same_rows(
        neighbors_df.groupBy("b.item").count(), [(0, 99_999), (1, 99_999), (2, 2)]
    )
