from collections import Counter, defaultdict

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_sorted_rows,
    sql_rows,
    table,
)
from tillhouse.functions.dates import WEEK, is_before
from tillhouse.plans.periods import CUTOFF
from tillhouse.plans.recommendations import personalized, product_vectors
from tillhouse.schemas import EVENTS_SCHEMA
from tillhouse.sources.model_cards import read_model_card
from tillhouse.sources.tables import load_table
from tillhouse.sql_forms import load_sql_query

INTERACTION_TYPES = ("view", "add_to_cart", "purchase")


def split_at_cutoff(data_dir):
    """Return each user's pre-cutoff products and the next week's (user, product) interactions."""
    history, holdout = defaultdict(set), set()
    for user, product, time, event_type in sql_rows(
        data_dir, load_sql_query("product_actions")
    ):
        if event_type in INTERACTION_TYPES and time < CUTOFF:
            history[user].add(product)
        elif event_type in INTERACTION_TYPES and time < CUTOFF + WEEK:
            holdout.add((user, product))
    return history, holdout


def collect_ranked_lists(rows):
    """Return ranked products per key, asserting consecutive ranks and non-increasing scores."""
    entries_by_key = defaultdict(list)
    for key, *entry in sorted(rows):
        entries_by_key[key].append(entry)
    for entries in entries_by_key.values():
        ranks, products, scores = map(list, zip(*entries))
        assert ranks == list(range(1, len(set(products)) + 1))
        assert scores == sorted(scores, reverse=True)
    return {
        key: [product for _, product, _ in entries]
        for key, entries in entries_by_key.items()
    }


def test_recommendations_beat_popularity_baseline_on_holdout_week(spark, sample_dir):
    history, holdout = split_at_cutoff(sample_dir)
    recommendations = collect_ranked_lists(
        collect_sorted_rows(
            personalized.personalized_recommendations(spark, sample_dir)
        )
    )
    popular = [
        p
        for p, _ in Counter(p for seen in history.values() for p in seen).most_common()
    ]
    baseline = {
        user: [p for p in popular if p not in seen][:10]
        for user, seen in history.items()
    }

    def count_hits(ranked_lists):
        return sum(
            (user, product) in holdout
            for user in ranked_lists
            for product in ranked_lists[user]
        )

    assert {
        user: len(products) for user, products in recommendations.items()
    } == dict.fromkeys(history, 10)
    assert count_hits(recommendations) > 1.2 * count_hits(baseline)


def test_recommendations_exclude_seen_products_and_ignore_post_cutoff_events(
    spark, awkward_dir, tmp_path
):
    events = load_table(spark, awkward_dir, "user_events")
    paths = str(tmp_path / "model"), str(tmp_path / "lists")
    rows = collect_sorted_rows(personalized.recommend_by_taste(events, *paths, CUTOFF))
    assert read_model_card(spark, paths[0])["scores"]["hit_rate"] > 0

    history, _ = split_at_cutoff(awkward_dir)
    known_products = set().union(*history.values())
    recommendations = collect_ranked_lists(rows)
    for user, seen in history.items():
        recommended = set(recommendations.get(user, []))
        assert recommended <= known_products - seen and len(recommended) == min(
            10, len(known_products - seen)
        )

    pre_cutoff_events = events.filter(is_before("event_time", CUTOFF))
    assert_same_rows(
        personalized.recommend_by_taste(pre_cutoff_events, *paths, CUTOFF), rows
    )


def test_retrained_model_is_promoted_only_if_it_beats_serving_version(spark, tmp_path):
    def make_view_rows(user, *views):
        return [
            (user, "view", product, timestamp_at(days=day), None)
            for product, day in views
        ]

    # "shade" first co-occurs with "lamp" in week two, so only later versions can learn the association.
    events = table(
        spark,
        make_view_rows("first", ("lamp", 0), ("bulb", 0))
        + make_view_rows("second", ("lamp", 8), ("shade", 8))
        + make_view_rows("third", ("lamp", 10), ("shade", 15))
        + make_view_rows("fourth", ("lamp", 16)),
        EVENTS_SCHEMA,
    )
    registry_path = str(tmp_path / "registry")
    with pytest.raises(FileNotFoundError):
        personalized.serve_recommendations(
            events, registry_path, str(tmp_path / "lists")
        )
    for weeks in (2, 3, 4, 4):
        versions = personalized.retrain_recommender(
            events, registry_path, timestamp_at(weeks=weeks)
        )

    decisions = versions.select("version", "promoted", "serving_version")
    assert_same_rows(decisions, [(1, True, 1), (2, True, 2), (3, False, 2)])
    served_df = personalized.serve_recommendations(
        events, registry_path, str(tmp_path / "lists")
    )
    assert set(collect_ranked_lists(collect_sorted_rows(served_df))["fourth"]) == {
        "bulb",
        "shade",
    }


def test_weekly_retraining_evaluates_candidate_against_serving_version(
    spark, awkward_dir
):
    initial, candidate = (
        personalized.recommender_retraining(spark, awkward_dir)
        .sort("version")
        .collect()
    )
    assert (initial.promoted, initial.incumbent_ndcg) == (True, None)
    assert candidate.promoted == (candidate.ndcg > candidate.incumbent_ndcg)
    assert candidate.serving_version == (2 if candidate.promoted else 1)


def test_nearest_neighbour_products_tend_to_share_category(spark, sample_dir):
    rows = collect_sorted_rows(
        product_vectors.learned_similar_products(spark, sample_dir)
    )
    eligible_products = sql_rows(
        sample_dir,
        f"""SELECT product_id FROM user_events
            WHERE event_type IN {INTERACTION_TYPES} AND product_id IS NOT NULL
            GROUP BY product_id
            HAVING count(DISTINCT user_id) >= 10""",
    )
    ranked_lists = collect_ranked_lists(rows)
    assert ranked_lists.keys() == {product for (product,) in eligible_products}
    assert all(
        len(neighbours) == 5 and set(neighbours) <= ranked_lists.keys() - {product}
        for product, neighbours in ranked_lists.items()
    )

    category_by_product = {
        row[0]: row[2] for row in sql_rows(sample_dir, load_sql_query("product_facts"))
    }
    category_matches = [
        category_by_product.get(a) is not None
        and category_by_product[a] == category_by_product.get(b)
        for a, _, b, _ in rows
    ]
    assert sum(category_matches) / len(category_matches) > 0.45


def test_sharded_training_produces_one_vector_per_product(spark, awkward_dir):
    events = load_table(spark, awkward_dir, "user_events")
    vectors = product_vectors.train_product_vectors(
        events, dimensions=4, iterations=1, shard_rows=2
    )
    expected = sql_rows(
        awkward_dir,
        f"""SELECT product_id, count(DISTINCT user_id), 4 FROM user_events
            WHERE event_type IN {INTERACTION_TYPES} AND product_id IS NOT NULL AND user_id IS NOT NULL
            GROUP BY product_id""",
    )
    assert_same_rows(
        vectors.selectExpr("product_id", "users", "size(vector)"), expected
    )


def test_merge_shards_computes_weighted_average_vector(spark):
    shards = [("p", 3, [4.0, 0.0]), ("p", 1, [0.0, 8.0]), ("q", 2, [1.0, 1.0])]
    shards = table(
        spark, shards, "product_id string, count bigint, features array<float>"
    )
    merged_df = product_vectors.merge_shards(shards, 2)
    assert_same_rows(merged_df, [("p", 4, [3.0, 2.0]), ("q", 2, [1.0, 1.0])])
