import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_sorted_rows,
    sql_rows,
    table,
)
from tillhouse.functions.dates import DAY, WEEK, is_before
from tillhouse.plans.models import (
    best_sellers,
    demand,
    prices,
    propensity,
    segments,
    title_categories,
)
from tillhouse.plans.models.training import is_held_out
from tillhouse.plans.periods import CUTOFF
from tillhouse.schemas import EVENTS_SCHEMA, PRODUCTS_SCHEMA
from tillhouse.sources.model_cards import read_model_card
from tillhouse.sources.tables import load_table, load_tables
from tillhouse.sql_forms import load_sql_query


def roc_auc(rows):
    positive_scores, negative_scores = (
        np.array([row[2] for row in rows if row[1] is label]) for label in (True, False)
    )
    return np.mean(np.sign(positive_scores[:, None] - negative_scores)) / 2 + 0.5


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def load_distinct_events(data_dir):
    return set(sql_rows(data_dir, load_sql_query("event_history")))


def test_title_category_model_meets_accuracy_threshold(spark, sample_dir):
    rows = collect_sorted_rows(title_categories.title_category_model(spark, sample_dir))
    assert (
        np.mean(
            [label == predicted for _, label, predicted in rows if label is not None]
        )
        > 0.65
    )


def test_best_seller_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    rows = collect_sorted_rows(best_sellers.best_seller_model(spark, sample_dir))
    assert roc_auc(rows) > 0.75
    assert abs(np.mean([probability - label for _, label, probability in rows])) < 0.02


def test_price_model_beats_mean_baseline(spark, sample_dir):
    product_facts = sql_rows(sample_dir, load_sql_query("product_facts"))
    mean_log_price = np.mean(
        [
            math.log(price)
            for asin, price, _ in product_facts
            if price and not asin[-1:].isdigit()
        ]
    )
    log_prices = np.log(
        [
            row[1:]
            for row in collect_sorted_rows(prices.price_model(spark, sample_dir))
            if row[1]
        ]
    )
    assert rmse(log_prices[:, 0] - log_prices[:, 1]) < 0.8 * rmse(
        log_prices[:, 0] - mean_log_price
    )


def test_propensity_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    rows = collect_sorted_rows(propensity.purchase_propensity_model(spark, sample_dir))
    assert roc_auc(rows) > 0.7
    assert abs(np.mean([probability - label for _, label, probability in rows])) < 0.07


def test_segmentation_converges_to_compact_clusters(spark, sample_dir):
    rows = collect_sorted_rows(segments.user_segments(spark, sample_dir))
    points = np.log1p([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    assert set(labels) == set(range(5))

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) > 0.98
    assert (
        np.square(points - centroids[labels]).sum()
        < 0.3 * np.square(points - points.mean(0)).sum()
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    category_by_product = {
        row[0]: row[2] for row in sql_rows(sample_dir, load_sql_query("product_facts"))
    }
    daily_sales = Counter(
        (category_by_product[product], time.date())
        for _, event_type, product, time, _ in load_distinct_events(sample_dir)
        if event_type == "purchase"
        and time
        and category_by_product.get(product) is not None
    )
    start = CUTOFF.date()
    training_categories = {
        category for category, day in daily_sales if start - 7 * WEEK <= day < start
    }
    forecast_dates = [start + offset * DAY for offset in range(7)]

    rows = collect_sorted_rows(demand.category_demand_forecast(spark, sample_dir))
    expected = [
        (category, day, daily_sales[category, day])
        for category in training_categories
        for day in forecast_dates
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    baseline_rmse = rmse(
        [
            daily_sales[category, day - WEEK] - actual
            for category, day, actual in expected
        ]
    )
    assert (
        rmse([forecast - actual for _, _, actual, forecast in rows])
        < 0.9 * baseline_rmse
    )


def test_holdout_labels_do_not_leak_into_product_models(spark, awkward_dir, tmp_path):
    products, categories = load_tables(spark, awkward_dir, "products", "categories")
    models = {
        "isbestseller": (True, best_sellers.predict_best_sellers),
        "price": (1e6, prices.predict_prices),
        "category_id": (
            9,
            lambda df, model_path: title_categories.suggest_categories(
                df, categories, model_path
            ),
        ),
    }
    for label_col, (mask_value, predict) in models.items():
        masked_label = F.when(
            is_held_out() & F.col(label_col).isNotNull(), mask_value
        ).otherwise(F.col(label_col))
        original_predictions, masked_predictions = (
            [
                (asin, predicted)
                for asin, _, predicted in collect_sorted_rows(
                    predict(df, str(tmp_path / label_col))
                )
            ]
            for df in (products, products.withColumn(label_col, masked_label))
        )
        assert original_predictions and all(
            0 < predicted < math.inf for _, predicted in original_predictions
        )
        assert_same_rows(masked_predictions, original_predictions)
        model_card = read_model_card(spark, str(tmp_path / label_col))
        assert model_card["parameters"] and model_card["scores"]["rows"] > 0


def test_post_cutoff_events_affect_labels_but_not_propensity_scores(
    spark, awkward_dir, tmp_path
):
    events = load_table(spark, awkward_dir, "user_events")
    rows = collect_sorted_rows(
        propensity.predict_purchases(events, str(tmp_path), CUTOFF)
    )
    valid_events = [
        row
        for row in load_distinct_events(awkward_dir)
        if row[0] is not None and row[3]
    ]
    active_users = {
        user
        for user, _, _, time, _ in valid_events
        if CUTOFF - 4 * WEEK <= time < CUTOFF
    }
    buyers = {
        row[0]
        for row in valid_events
        if row[1] == "purchase" and CUTOFF <= row[3] < CUTOFF + WEEK
    }
    assert_same_rows(
        [row[:2] for row in rows], [(user, user in buyers) for user in active_users]
    )

    pre_cutoff_predictions = propensity.predict_purchases(
        events.filter(is_before("event_time", CUTOFF)), str(tmp_path), CUTOFF
    )
    assert_same_rows(
        pre_cutoff_predictions,
        [(user, False, probability) for user, _, probability in rows],
    )


def test_five_distinct_profiles_form_five_segments_and_new_users_are_assigned(
    spark, tmp_path
):
    def make_view_events(**view_counts):
        rows = [
            (user, "view", "p", timestamp_at(seconds=n), None)
            for user in view_counts
            for n in range(view_counts[user])
        ]
        return table(spark, rows, EVENTS_SCHEMA)

    segmented_df = segments.segment_users(
        make_view_events(a=1, twin=1, b=2, c=4, d=9, e=30), str(tmp_path)
    )
    expected = {"a": 0, "twin": 0, "b": 1, "c": 2, "d": 3, "e": 4}
    assert_same_rows(segmented_df.select("user_id", "segment"), expected.items())
    assigned_df = segments.assign_segments(make_view_events(new=25), str(tmp_path))
    assert_same_rows(assigned_df, [("new", 25, 0, 0, 1, 4)])


def test_users_with_identical_features_form_one_segment(spark, tmp_path):
    events = table(
        spark,
        [(user, "view", "p", timestamp_at(), None) for user in "ab"],
        EVENTS_SCHEMA,
    )
    assert_same_rows(
        segments.segment_users(events, str(tmp_path)).select("segment"), [(0,), (0,)]
    )


def test_empty_training_set_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(ValueError, match="no priced products"):
        prices.predict_prices(
            table(spark, [("A", "Lamp")], PRODUCTS_SCHEMA), str(tmp_path)
        )


def test_voting_model_retains_all_category_votes_per_word(spark, tmp_path):
    titles = [
        ("common" if category_id < 12 else "other", category_id)
        for category_id in range(40)
    ]
    titles = table(spark, titles, "title string, category_id bigint")
    title_categories.train_voting_model(titles, str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path / "votes")).filter("word = 'common'").count()
        == 12
    )


@pytest.mark.parametrize("broadcast_votes", [0, 3, 1_000])
def test_predicted_categories_are_independent_of_broadcast_limit(
    spark, tmp_path, monkeypatch, broadcast_votes
):
    monkeypatch.setattr(title_categories, "BROADCAST_VOTES", broadcast_votes)
    priors = table(
        spark, [(1, 0.2), (2, 0.3), (3, 0.5)], "category_id bigint, prior double"
    )
    priors.write.parquet(str(tmp_path / "priors"))
    votes = [("red", 2, 0.3), ("red", 1, 0.3), ("lamp", 2, 0.1), ("faint", 2, 1e-9)]
    votes = table(spark, votes, "word string, category_id bigint, vote double")
    votes.write.parquet(str(tmp_path / "votes"))

    expected = [
        ("A", "red", 1),
        ("B", "Red lamp", 2),
        ("C", "faint", 2),
        ("D", "new", 3),
    ]
    expected += [("E", "", 3), ("F", None, 3)]
    titles = table(spark, expected, "asin string, title string")
    assert_same_rows(
        title_categories.with_predicted_category(titles, str(tmp_path)), expected
    )
