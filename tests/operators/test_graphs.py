import random
import re
from itertools import combinations

import numpy as np

from tests.support import assert_same_rows, get_executed_plan, settings, table
from tillhouse.operators import communities
from tillhouse.operators import pagerank as ranking
from tillhouse.operators.communities import find_communities
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.pagerank import pagerank

EDGE_SCHEMA = "source int, target int, weight bigint"


def test_connected_components_merge_long_chain_and_ignore_high_degree_links(spark):
    chain = [(member, member + step) for member in range(300) for step in (0, 1)]
    at_limit = [(member, -1) for member in (400, 401, 402, 402)]
    over_limit = [(member, -2) for member in (402, 500, 501, 502)]
    unlinked = [(600, None), (601, None)]
    links_df = table(
        spark, chain + at_limit + over_limit + unlinked, "member int, link int"
    )
    assert_same_rows(
        find_connected_components(links_df, max_sharers=3),
        [(member, 0, 300) for member in range(300)]
        + [(member, 400, 3) for member in (400, 401, 402)]
        + [(member, member, 1) for member in (500, 501, 502, 600, 601)],
    )


def power_iteration(edges, iterations):
    num_nodes = 1 + max(node for edge in edges for node in edge[:2])
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] += weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = (
            0.85 * scores @ (weights / weights.sum(axis=1, keepdims=True))
            + 0.15 / num_nodes
        )
    return enumerate(scores.tolist())


def test_pagerank_matches_power_iteration_with_dangling_nodes(spark):
    rng = random.Random(8)
    edges = [
        (rng.randrange(20), target, rng.randint(1, 9))
        for target in range(30)
        for _ in range(2)
    ]
    edges.append((30, 0, 1))
    assert_same_rows(
        pagerank(table(spark, edges, EDGE_SCHEMA), 7), power_iteration(edges, 7)
    )


def test_pagerank_matches_power_iteration_on_acyclic_graph(spark):
    edges = [(0, 1, 1), (1, 2, 3)]
    assert_same_rows(
        pagerank(table(spark, edges, EDGE_SCHEMA), 9), power_iteration(edges, 9)
    )


def test_pagerank_shards_hubs_and_does_not_reshuffle_edges(spark, monkeypatch):
    plans, original_inflows = [], ranking._inflows

    def inflows_spy(*args):
        plans.append(get_executed_plan(original_inflows(*args)))
        return original_inflows(*args)

    monkeypatch.setattr(ranking, "LINKS_PER_SHARD", 3)
    monkeypatch.setattr(ranking, "_inflows", inflows_spy)
    edges = [(0, target, target) for target in range(1, 20)] + [(5, 0, 1)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            pagerank(table(spark, edges, EDGE_SCHEMA), 2), power_iteration(edges, 2)
        )
    join_to_scan_match = re.search(
        "SortMergeJoin(.*?)InMemoryTableScan", plans[-1], re.DOTALL
    )
    assert "Exchange" not in join_to_scan_match[1]


def test_communities_reach_near_optimal_modularity_on_long_path(spark):
    path = [(node, node + 1, 1) for node in range(399)]
    labels = {
        node: label
        for node, label, _ in find_communities(
            table(spark, path, EDGE_SCHEMA)
        ).collect()
    }
    internal_edge_fraction = np.mean([labels[a] == labels[b] for a, b, _ in path])
    _, volumes = np.unique(
        [labels[node] for edge in path for node in edge[:2]], return_counts=True
    )
    # Twenty communities of twenty consecutive nodes give the maximum modularity, just above 0.9.
    assert internal_edge_fraction - ((volumes / volumes.sum()) ** 2).sum() > 0.89


def test_loosely_connected_cliques_form_separate_communities(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    internal_edges = [
        (a, b, 3) for clique in cliques for a, b in combinations(clique, 2)
    ]
    bridges = [(clique[0], (clique[0] + 7) % 30, 1) for clique in cliques]
    assert_same_rows(
        find_communities(table(spark, internal_edges + bridges, EDGE_SCHEMA)),
        [(node, clique[0], 6) for clique in cliques for node in clique],
    )


def test_communities_shard_hubs_and_do_not_reshuffle_edges(spark, monkeypatch):
    plans = []
    original_best_moves = communities._best_moves

    def best_moves_spy(*args):
        moves_df = original_best_moves(*args)
        if not plans:
            plans.append(get_executed_plan(moves_df))
        return moves_df

    monkeypatch.setattr(communities, "EDGES_PER_SHARD", 2)
    monkeypatch.setattr(communities, "_best_moves", best_moves_spy)
    star_edges = [(hub, hub + leaf, 5) for hub in (0, 10) for leaf in range(1, 7)]
    assert_same_rows(
        find_communities(table(spark, [*star_edges, (0, 10, 1)], EDGE_SCHEMA)),
        [(hub + leaf, hub, 7) for hub in (0, 10) for leaf in range(7)],
    )
    join_to_scan_match = re.search(
        "SortMergeJoin(.*?)InMemoryTableScan", plans[0], re.DOTALL
    )
    assert "Exchange" not in join_to_scan_match[1]
