import math
from collections import Counter
from datetime import date

from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_sorted_rows,
    settings,
    sql_rows,
    table,
)
from tillhouse import session
from tillhouse.plans.behaviour.categories import approx_category_reach
from tillhouse.plans.behaviour.engagement import ENGAGEMENT_SCHEMA, update_engagement
from tillhouse.plans.behaviour.features import build_user_features
from tillhouse.plans.behaviour.view_features import build_view_features
from tillhouse.plans.graphs.browsing import product_communities
from tillhouse.schemas import EVENTS_SCHEMA, PRODUCTS_SCHEMA
from tillhouse.sources.tables import read_table
from tillhouse.sql_forms import load_sql_query


def test_late_events_overwrite_only_affected_partitions(spark, tmp_path):
    initial_rows = [
        ("a", "view", "p", timestamp_at(), None),
        ("a", "view", "p", timestamp_at(days=1), None),
    ]
    late_rows = [
        initial_rows[1],
        ("b", "purchase", "p", timestamp_at(days=1, hours=23), None),
    ]
    history = table(spark, initial_rows + late_rows, EVENTS_SCHEMA)

    update_engagement(
        table(spark, initial_rows, EVENTS_SCHEMA),
        table(spark, initial_rows, EVENTS_SCHEMA),
        str(tmp_path),
    )
    unaffected_files = set((tmp_path / "event_date=2024-03-01").iterdir())
    for _ in range(2):
        update_engagement(
            table(spark, late_rows, EVENTS_SCHEMA), history, str(tmp_path)
        )
        assert_same_rows(
            read_table(spark, str(tmp_path), ENGAGEMENT_SCHEMA),
            [(date(2024, 3, 1), "p", 1, 0, 0, 1), (date(2024, 3, 2), "p", 1, 0, 1, 2)],
        )
    assert set((tmp_path / "event_date=2024-03-01").iterdir()) == unaffected_files


def test_user_features_overwrite_only_matching_cutoff(spark, tmp_path):
    events = table(
        spark,
        [("a", "view", "p", timestamp_at(days=day), None) for day in range(3)],
        EVENTS_SCHEMA,
    )
    for days in (1, 2, 2):
        build_user_features(
            events,
            table(spark, [], PRODUCTS_SCHEMA),
            str(tmp_path),
            timestamp_at(days=days),
        )
    assert_same_rows(
        read_table(spark, str(tmp_path)).select("views", "recency_days"),
        [(1, 1), (2, 1)],
    )


def test_approx_weekly_reach_is_close_to_exact_count(spark, sample_dir):
    exact = sql_rows(
        sample_dir,
        f"""SELECT category_id, date_trunc('week', event_time)::DATE,
                   count(DISTINCT event_time::DATE), count(DISTINCT user_id)
            FROM ({load_sql_query("product_actions")})
            JOIN ({load_sql_query("product_facts")}) USING (product_id)
            WHERE category_id IS NOT NULL
            GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_category_reach(spark, sample_dir))
    }
    assert estimates.keys() == {row[:3] for row in exact}
    assert all(math.isclose(estimates[row[:3]], row[3], rel_tol=0.05) for row in exact)


def test_communities_have_high_modularity_and_are_deterministic(spark, sample_dir):
    rows = collect_sorted_rows(product_communities(spark, sample_dir))
    community_by_product = {product: label for product, label, _ in rows}
    edges = sql_rows(sample_dir, load_sql_query("product_moves"))
    assert community_by_product.keys() == {
        product for edge in edges for product in edge[:2]
    }

    sizes = Counter(community_by_product.values())
    assert all(
        community_by_product[label] == label <= product and size == sizes[label]
        for product, label, size in rows
    )

    volumes, internal_weight = Counter(), 0
    for source, target, weight, _ in edges:
        volumes[community_by_product[source]] += weight
        volumes[community_by_product[target]] += weight
        internal_weight += (
            2 * weight * (community_by_product[source] == community_by_product[target])
        )
    total_volume = volumes.total()
    assert (
        internal_weight / total_volume
        - sum((volume / total_volume) ** 2 for volume in volumes.values())
        > 0.45
    )

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(product_communities(spark, sample_dir)) == rows


def test_shuffle_partitions_scale_with_view_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    events = table(
        spark,
        [("a", "view", "p", timestamp_at(hours=n), None) for n in range(60)],
        EVENTS_SCHEMA,
    )
    single_partition_conf = {
        session.SHUFFLE_PARTITIONS: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, single_partition_conf):
        features = build_view_features(events, str(tmp_path / "features"))
        assert session.shuffle_partitions(spark) == 1
    assert len(features.inputFiles()) == 6
    assert_same_rows(
        features,
        [("a", "p", timestamp_at(hours=n), n, 0, n, 0, False) for n in range(60)],
    )


def test_aqe_does_not_coalesce_partitions_sized_by_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    events = table(
        spark,
        [("a", "view", "p", timestamp_at(hours=n), None) for n in range(60)],
        EVENTS_SCHEMA,
    )
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    single_partition_conf = {
        session.SHUFFLE_PARTITIONS: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, {**single_partition_conf, coalesce_key: "true"}):
        features = build_view_features(events, str(tmp_path / "features"))
        assert spark.conf.get(coalesce_key) == "true"
    assert len(features.inputFiles()) == 6
