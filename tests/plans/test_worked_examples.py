"""Hand-computed expected results, with rows on both sides of every boundary. No SQL version is used."""

import math
from datetime import date, timedelta

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_event_message,
    make_message,
    write_parquet_file,
)
from tillhouse import schemas
from tillhouse.plans.behaviour import activity, conversion, sessions, view_features
from tillhouse.plans.behaviour.categories import category_revenue_rollup
from tillhouse.plans.catalog import categories, changes, dimension
from tillhouse.plans.events import consumers, enrichment, topic_health
from tillhouse.plans.graphs import browsing
from tillhouse.plans.periods import CUTOFF
from tillhouse.plans.profiling import tables
from tillhouse.plans.recommendations import evaluation
from tillhouse.plans.users import lookalikes

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query against the rows given per table. Unspecified tables are empty."""

    def run_query(query, **rows_by_table):
        for name, schema in schemas.TABLE_SCHEMAS.items():
            write_parquet_file(
                tmp_path / f"{name}.parquet", rows_by_table.get(name, []), schema
            )
        return query(spark, str(tmp_path))

    return run_query


def event(kind):
    return lambda user, time=timestamp_at(), product="p": (
        user,
        kind,
        product,
        time,
        None,
    )


view, cart, remove, buy = map(
    event, ["view", "add_to_cart", "remove_from_cart", "purchase"]
)


def make_product_row(asin, category_id=None, **values):
    values |= {"asin": asin, "category_id": category_id}
    return tuple(values.get(name) for name in schemas.PRODUCTS_SCHEMA.names)


def test_active_users_count_on_days_7_and_28_but_not_after(run):
    day_by_user = {"a": 0, "b": 6, "c": 7, "d": 27, "e": 28}
    events = [view(user, timestamp_at(days=day)) for user, day in day_by_user.items()]
    assert_same_rows(
        run(
            activity.active_users,
            user_events=[
                *events,
                view("b", timestamp_at(days=8) - ONE_MICROSECOND),
                view(None),
            ],
        ),
        [
            (date(2024, 3, 1), 1, 1, 1, 1),
            (date(2024, 3, 7), 1, 2, 2, 1),
            (date(2024, 3, 8), 2, 2, 3, 1),
            (date(2024, 3, 28), 1, 1, 4, 1),
            (date(2024, 3, 29), 1, 2, 4, 1),
        ],
    )


def test_cohorts_start_on_monday_and_ignore_other_years(run):
    monday = timestamp_at(days=3)
    events = [
        view("a", monday - ONE_MICROSECOND),
        view("a", monday),
        view("b"),
        view("c", monday),
    ]
    assert_same_rows(
        run(
            activity.cohort_retention,
            user_events=[*events, view("c", timestamp_at(days=-100))],
        ),
        [
            (date(2024, 2, 26), 0, 2, 2, 1.0),
            (date(2024, 2, 26), 1, 2, 1, 0.5),
            (date(2024, 3, 4), 0, 1, 1, 1.0),
        ],
    )


def test_funnel_window_ends_168_hours_after_first_view(run):
    window_end = timestamp_at(hours=168)
    events = [view(user) for user in "abcd"] + [
        view("e", product="unknown"),
        view("b", window_end),
    ]
    events += [
        cart("a", window_end),
        buy("a", window_end),
        cart("b", window_end + ONE_MICROSECOND),
    ]
    events += [
        cart("c"),
        buy("c", window_end + ONE_MICROSECOND),
        buy("d"),
        cart("d", timestamp_at() + ONE_MICROSECOND),
    ]
    products = [make_product_row("p", 2), make_product_row("p", 1)]
    result_df = run(conversion.conversion_funnel, user_events=events, products=products)
    assert_same_rows(result_df, [(1, 4, 3, 1, 0.25), (None, 1, 0, 0, 0.0)])


def test_cart_is_abandoned_after_24_hours(run):
    window_end = timestamp_at(hours=24)
    events = [cart(user) for user in "aabcd"] + [
        remove("a"),
        buy("a", window_end),
        remove("b", window_end),
    ]
    events += [
        buy("b", window_end + ONE_MICROSECOND),
        remove("c", window_end + ONE_MICROSECOND),
        buy("d", timestamp_at() - ONE_MICROSECOND),
    ]
    assert_same_rows(
        run(conversion.cart_abandonment, user_events=events), [("p", 4, 1, 1, 2, 0.5)]
    )


def test_attribution_lookback_is_exactly_168_hours(run):
    window_start = timestamp_at(hours=-168)
    views = [
        view("a", time)
        for time in (
            window_start - ONE_MICROSECOND,
            window_start,
            window_start,
            timestamp_at(),
            timestamp_at() + ONE_MICROSECOND,
        )
    ]
    assert_same_rows(
        run(conversion.purchase_attribution, user_events=[*views, buy("a"), buy("b")]),
        [
            ("a", "p", timestamp_at(), 2, window_start, timestamp_at()),
            ("b", "p", timestamp_at(), 0, None, None),
        ],
    )


def test_features_use_previous_168_hours_and_labels_use_next_24(run):
    feature_start = timestamp_at(hours=-168)
    label_end = timestamp_at(hours=24)
    events = [
        buy("a", feature_start - ONE_MICROSECOND),
        buy("a", feature_start),
        buy("a", product="q"),
        buy("a", label_end),
    ]
    events += [
        view("a"),
        view("a"),
        view("b", timestamp_at() - ONE_MICROSECOND),
        buy("b", label_end),
    ]
    assert_same_rows(
        run(view_features.point_in_time_features, user_events=events),
        [
            ("a", "p", timestamp_at(), 0, 1, 1, 1, True),
            ("b", "p", timestamp_at() - ONE_MICROSECOND, 0, 0, 0, 2, False),
        ],
    )


def test_gap_of_exactly_30_minutes_does_not_end_session(run):
    at_timeout = timestamp_at(minutes=30)
    after_timeout = timestamp_at(minutes=60) + ONE_MICROSECOND
    events = [
        view("a"),
        view("a"),
        buy("a", at_timeout, "q"),
        view("a", after_timeout, None),
    ]
    assert_same_rows(
        run(sessions.user_sessions, user_events=events),
        [
            ("a", timestamp_at(), at_timeout, 2, 2, 1),
            ("a", after_timeout, after_timeout, 1, 0, 0),
        ],
    )


def test_view_transition_gap_is_at_most_30_minutes(run):
    window_end = timestamp_at(minutes=30)
    events = [view(user) for user in "abcd"] + [
        view("a", window_end, "r"),
        view("b", window_end, "r"),
    ]
    events += [
        buy("b", timestamp_at(minutes=1), "x"),
        view("c", timestamp_at(), "q"),
        view("d", window_end + ONE_MICROSECOND, "q"),
    ]
    assert_same_rows(
        run(browsing.viewed_next, user_events=events),
        [("p", 1, "r", 2, 2 / 3), ("p", 2, "q", 1, 1 / 3)],
    )


def test_rollup_distinguishes_null_category_from_subtotals(run):
    first_week = date(2024, 2, 26)
    second_week = date(2024, 3, 4)
    events = [
        buy("a"),
        buy("a"),
        buy("a", timestamp_at(days=3)),
        buy(None, product="unknown"),
    ]
    products = [
        make_product_row("p", 1, price=2.5),
        make_product_row("p", 4, price=0.0),
    ]
    assert_same_rows(
        run(category_revenue_rollup, user_events=events, products=products),
        [
            ("category_week", 1, first_week, 1, 1, 2.5),
            ("category_week", 1, second_week, 1, 1, 2.5),
            ("category_week", None, first_week, 1, 0, 0.0),
            ("category", 1, None, 2, 1, 5.0),
            ("category", None, None, 1, 0, 0.0),
            ("week", None, first_week, 2, 1, 2.5),
            ("week", None, second_week, 1, 1, 2.5),
            ("total", None, None, 3, 1, 5.0),
        ],
    )


def test_category_summary_ignores_invalid_values(run):
    valid_product = make_product_row(
        "a", 1, price=10.0, listprice=40.0, stars=5.0, boughtinlastmonth=3
    )
    products = [
        *[valid_product] * 2,
        make_product_row(
            "b", 1, price=20.0, listprice=20.0, stars=5.1, boughtinlastmonth=-1
        ),
        make_product_row(
            "c", 1, price=0.0, stars=4.0, isbestseller=True, boughtinlastmonth=9
        ),
        make_product_row("d", 2, price=math.inf, stars=0.0),
        make_product_row("e", None),
    ]
    category_rows = [(1, "b"), (1, "B"), (2, None), (None, "x")]
    assert_same_rows(
        run(categories.category_summary, products=products, categories=category_rows),
        [(1, "B", 3, 1, 15.0, 0.75, 4.5, 30.0), (2, None, 1, 0, None, None, None, 0.0)],
    )


def test_top_ten_products_break_ties_deterministically(run):
    products = [
        make_product_row(asin, 1, boughtinlastmonth=2) for asin in "abcdefghijkk"
    ]
    products += [
        make_product_row("k", 1, reviews=1),
        make_product_row("z", 1, boughtinlastmonth=3, reviews=-1),
    ]
    products += [make_product_row("unsold", 2, boughtinlastmonth=0)]
    tied_rows = [
        (1, rank, asin, 2, 0, 0.08) for rank, asin in enumerate("abcdefgh", start=3)
    ]
    assert_same_rows(
        run(categories.category_top_products, products=products),
        [(1, 1, "z", 3, 0, 0.12), (1, 2, "k", 2, 1, 0.08), *tied_rows],
    )


def test_drift_is_kolmogorov_smirnov_statistic(run):
    old_products = [
        make_product_row("a", price=price, stars=4.0)
        for price in (1.0, 2.0, 2.0, 7.0, math.nan)
    ]
    new_records = [
        (n, f"a,,,,,,{price},,,,") for n, price in enumerate(["2", "3", "$4"])
    ]
    result_df = run(
        changes.catalog_profile_drift, products=old_products, product_csv=new_records
    )
    assert_same_rows(
        result_df.filter("column_name IN ('price', 'stars', 'reviews')"),
        [
            ("price", 4, 2, 3.0, 2.5, 0.25),
            ("stars", 5, 0, 4.0, None, None),
            ("reviews", 0, 0, None, None, None),
        ],
    )


def test_join_audit_classifies_every_join_outcome(run):
    products = [
        make_product_row("a", category) for category in (None, 1, 1, 2, 2, 2, 3)
    ]
    category_rows = [(None, "x"), (1, "a"), (2, "b"), (2, "b"), (4, "d"), (4, "e")]
    assert_same_rows(
        run(
            dimension.dimension_join_audit, products=products, categories=category_rows
        ),
        [
            (None, 1, 1, 0, "null_key"),
            (1, 2, 1, 2, "ok"),
            (2, 3, 2, 6, "multiplied"),
            (3, 1, 0, 0, "unknown_category"),
            (4, 0, 2, 0, "unused"),
        ],
    )


def test_enrichment_keeps_one_row_per_event_and_matches_join_keys_exactly(run):
    events = [view("7"), view("007", product="P"), (None,) * 5]
    result_df = run(
        enrichment.enriched_events,
        user_events=events,
        products=[
            make_product_row("p", 2, price=3.0),
            make_product_row("p", 1, price=-1.0),
            make_product_row(None, 1),
        ],
        categories=[(1, "b"), (1, "B")],
        users=[(7, None, None)],
    )
    unmatched_values = (False, None, None, None, False)
    enrichment_values = [(True, 3.0, 1, "B", True), unmatched_values, unmatched_values]
    assert_same_rows(
        result_df,
        [event_row + values for event_row, values in zip(events, enrichment_values)],
    )


def test_arrival_delay_hour_and_day_thresholds_are_exclusive(run):
    delays = [-1e-6, 0, 3600, 3600.000001, 86400, 86401]
    messages = [
        make_event_message(
            0, "u", "view", "p", timestamp_at(seconds=-delay), timestamp_at()
        )
        for delay in delays
    ]
    assert_same_rows(
        run(
            topic_health.event_arrival_delay,
            topic_messages=[*messages, make_message(0, "{}")],
        ),
        [(date(2024, 3, 1), 6, 1, 3, 1, 3600.0000005, 86400.95)],
    )


def test_payload_fields_are_listed_by_exact_name_and_type(run):
    payloads = [
        '{"user_id": 7, "more": {"user_id": "x"}}',
        '{"user_id": 1.5, "User_id": null}',
    ]
    messages = [
        make_message(n, payload, timestamp_at(days=n))
        for n, payload in enumerate([*payloads, "[]"])
    ]
    assert_same_rows(
        run(topic_health.payload_schema_drift, topic_messages=messages),
        [
            ("user_id", "number", 2, timestamp_at(), timestamp_at(days=1), True),
            ("more", "object", 1, timestamp_at(), timestamp_at(), False),
            ("User_id", "null", 1, timestamp_at(days=1), timestamp_at(days=1), False),
        ],
    )


SENT_MESSAGES = [
    make_message(5, "ab"),
    make_message(6, None),
    make_message(9, "é", timestamp_at() - ONE_MICROSECOND),
    make_message(11, "", timestamp_at(days=1)),
]


def test_partition_audit_counts_offset_gaps_and_out_of_order_timestamps(run):
    assert_same_rows(
        run(
            topic_health.topic_partition_audit,
            topic_messages=[*SENT_MESSAGES, make_message(3, "x", topic="t")],
        ),
        [("user_events", 0, 4, 4, 5, 11, 2, 3, 1), ("t", 0, 1, 1, 3, 3, 0, 0, 0)],
    )


def test_consumer_lag_is_measured_from_last_committed_offset(run):
    commits = [
        ("a", 0, 12),
        ("a", 0, 9),
        ("b", 0, 10),
        ("b", 1, 4),
        ("b", 2, 1),
        ("c", 1, None),
    ]
    offsets = [
        (n, job, "user_events", *partition_offset, timestamp_at())
        for n, (job, *partition_offset) in enumerate(commits)
    ]
    messages = [*SENT_MESSAGES, make_message(3, "x", partition=1)]
    assert_same_rows(
        run(
            consumers.consumer_lag, topic_messages=messages, consumer_offsets=offsets
        ).drop("topic"),
        [
            ("a", 0, 9, 11, 2, 2, timestamp_at() - ONE_MICROSECOND),
            ("a", 1, None, 3, 1, 1, timestamp_at()),
            ("b", 0, 10, 11, 1, 0, timestamp_at(days=1)),
            ("b", 1, 4, 3, 0, 0, None),
            ("b", 2, 1, None, 0, 0, None),
            ("c", 0, None, 11, 4, 4, timestamp_at() - ONE_MICROSECOND),
            ("c", 1, None, 3, 1, 1, timestamp_at()),
        ],
    )


def test_ranking_metrics_for_single_user(run):
    before_cutoff = CUTOFF - ONE_MICROSECOND
    holdout_end = CUTOFF + timedelta(days=7) - ONE_MICROSECOND
    # The ranking is p, q, r, s. The user already bought p, so q, r and s are recommended; r and x are relevant.
    events = [
        buy("a", before_cutoff),
        *(buy("b", before_cutoff, item) for item in "pqrs"),
    ]
    events += [buy("a", CUTOFF), buy("a", CUTOFF, "r"), buy("a", holdout_end, "x")]
    events += [buy("a", holdout_end + ONE_MICROSECOND, "q")]
    ndcg = (1 / math.log2(3)) / (1 + 1 / math.log2(3))
    assert_same_rows(
        run(evaluation.recommendation_evaluation, user_events=events),
        [
            (1, 1, 0.0, 0.0, 0.0, 0.0),
            (5, 1, 0.2, 0.5, 1.0, ndcg),
            (10, 1, 0.1, 0.5, 1.0, ndcg),
        ],
    )


def test_nan_counts_as_missing_but_empty_string_does_not(run):
    result_df = run(
        tables.missing_cell_ratio,
        products=[make_product_row("", 0, price=math.nan)],
        categories=[(1, None), (2, ""), (3, "x")],
    )
    assert_same_rows(
        result_df,
        [
            ("products", 11, 9, 81.8),
            ("categories", 6, 1, 16.7),
            ("user_events", 0, 0, None),
        ],
    )


def test_spearman_correlation_uses_average_rank_for_ties(run):
    pairs = [(1.0, 0), (2.0, 0), (3.0, 1), (4.0, 7), (math.nan, 0), (2.5, None)]
    products = [
        make_product_row("a", stars=stars, reviews=reviews, price=1.0)
        for stars, reviews in pairs
    ]
    result_df = run(tables.numeric_correlations, products=products)
    # The ranks of the reviews are 1.5, 1.5, 3 and 4.
    assert_same_rows(
        result_df.filter("left_column = 'stars'").drop("left_column"),
        [
            ("reviews", 4, 11 / math.sqrt(5 * 34), 4.5 / math.sqrt(5 * 4.5)),
            ("price", 5, None, None),
            ("listprice", 0, None, None),
            ("boughtinlastmonth", 0, None, None),
        ],
    )


def test_email_matching_normalizes_only_ascii_case_and_surrounding_spaces(run):
    emails = [" A@x.test", "a@x.test", "é@x.test", "É@x.test", None, None, "", " "]
    assert_same_rows(
        run(
            lookalikes.email_lookalikes,
            users=[(n, "", email) for n, email in enumerate(emails)],
        ),
        [(0, " A@x.test", "a@x.test", 0, 2), (1, "a@x.test", "a@x.test", 0, 2)],
    )
