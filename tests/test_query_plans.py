"""Tests for the physical plan properties that let queries scale to much larger tables."""

import re

import pytest

from tests.support import get_executed_plan
from tillhouse.plans.behaviour import activity, conversion, sessions
from tillhouse.plans.catalog import categories, dimension
from tillhouse.plans.events import topic_health
from tillhouse.plans.profiling import tables
from tillhouse.plans.recommendations import baskets
from tillhouse.plans.users import registration


@pytest.mark.parametrize(
    "query",
    [
        activity.active_users,
        baskets.bought_together,
        categories.category_top_products,
        conversion.cart_abandonment,
        conversion.purchase_attribution,
        registration.surrogate_ids,
        sessions.user_sessions,
        tables.top_values,
        topic_health.event_arrival_delay,
        topic_health.topic_partition_audit,
    ],
    ids=lambda query: query.__name__,
)
def test_ordered_queries_avoid_single_partition_nested_loops_and_udfs(
    spark, awkward_dir, query
):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Pandas", plan)


def test_category_join_prunes_columns_and_broadcasts_categories(spark, sample_dir):
    joined_df = dimension.category_join(spark, sample_dir)
    plan = get_executed_plan(joined_df)
    assert (
        re.search("BroadcastHashJoin.*BuildRight", plan)
        and "hashpartitioning" not in plan
    )
    assert not re.search("imgurl|producturl|listprice", plan)


def test_funnel_uses_one_pruned_scan_per_step(spark, sample_dir):
    plan = get_executed_plan(conversion.conversion_funnel(spark, sample_dir))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "event_type" in line
    ]
    assert len(scans) == 3 and not any("ip_address" in scan for scan in scans)
