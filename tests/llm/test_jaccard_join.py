import random
from itertools import combinations

import pytest

from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, table
from tillhouse.llm import jaccard_join
from tillhouse.llm.classes import find_roots
from tillhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    link_similar,
    similar_pairs,
)


def make_corpus_rows():
    rng = random.Random(0)
    base_words = generate_text(150, 2).split()
    chain_words = generate_text(200, 3).split()
    rows = [row for row in make_edge_case_rows() if row[0] is not None]
    for doc_id in range(100, 140):
        words = list(base_words)
        for i in rng.sample(range(150), rng.randrange(4)):
            words[i] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    rows += [
        (200 + step, " ".join(chain_words[8 * step : 8 * step + 100]))
        for step in range(12)
    ]
    # Sharing 40 of 50 five-grams is exactly at the Jaccard threshold; 39 is just below it.
    at_threshold = generate_text(54, 4).split()
    below_threshold = generate_text(54, 5).split()
    rows += [(300, " ".join(at_threshold)), (301, " ".join(at_threshold[:44]))]
    rows += [(302, " ".join(below_threshold)), (303, " ".join(below_threshold[:43]))]
    return rows + [
        (400, "Two  words"),
        (401, "two\nwords"),
        (402, "two"),
        (403, ""),
        (404, None),
    ]


def make_near_duplicates(first_id, edit_counts, seed):
    """Return one copy of a 200-word text per edit count, with that many words replaced."""
    rng = random.Random(seed)
    base_words = generate_text(200, seed).split()
    rows = []
    for doc_id, num_edits in enumerate(edit_counts, first_id):
        words = list(base_words)
        for i in rng.sample(range(200), num_edits):
            words[i] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


def ngrams(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
    )


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / max(len(left) + len(right) - intersection_size, 1)


def brute_force_clusters(rows):
    ngram_sets = [ngrams(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        if jaccard(ngram_sets[left], ngram_sets[right]) >= 0.8:
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    return [
        (doc_id, min(rows[member][0] for member in members), len(members), link_count)
        for (doc_id, _), members, link_count in zip(rows, clusters, link_counts)
    ]


def test_selects_strictest_lsh_banding_that_meets_target_recall():
    assert SimilarityConfig().banding() == (24, 5)
    assert SimilarityConfig(recall=0.9).banding() == (13, 8)
    with pytest.raises(ValueError, match="recall"):
        SimilarityConfig(threshold=0.1, max_hashes=8).banding()


@pytest.mark.parametrize("tile_ngrams", [1 << 18, 700])
def test_clusters_and_links_match_brute_force_regardless_of_tile_size(
    spark, tile_ngrams
):
    rows = make_corpus_rows()
    result_df = link_similar(
        create_documents_df(spark, rows), SimilarityConfig(tile_ngrams=tile_ngrams)
    )
    assert_same_rows(result_df, brute_force_clusters(rows))


def test_large_clusters_with_dense_core_and_outliers_match_brute_force(spark):
    # Copies with up to two edits stay in the cluster's core; those with five match no other copy.
    rows = make_near_duplicates(
        0, [0, 1, 1, 2, 2, 3, 4, 5] * 15, 7
    ) + make_near_duplicates(500, [1, 3] * 30, 8)
    rows += [(1000 + doc_id, text) for doc_id, text in rows[::7]]
    result_df = link_similar(
        create_documents_df(spark, rows), SimilarityConfig(tile_ngrams=3000)
    )
    assert_same_rows(result_df, brute_force_clusters(rows))


def test_links_large_dense_cluster_without_pairwise_comparisons(spark, monkeypatch):
    def fail_if_called(similarity, members):
        raise AssertionError("two close copies were compared with each other")

    monkeypatch.setattr(jaccard_join, "_count_links", fail_if_called)
    rows = make_near_duplicates(0, [1] * 400, 9)
    result_df = link_similar(
        create_documents_df(spark, rows), SimilarityConfig(tile_ngrams=6000)
    )
    assert_same_rows(result_df, [(doc_id, 0, 400, 399) for doc_id, _ in rows])


def test_similar_pairs_returns_all_matches_between_distinct_ngram_sets(spark):
    rows = make_corpus_rows()
    id_by_ngrams = {ngrams(text): doc_id for doc_id, text in reversed(rows)}
    pairs = combinations(sorted(id_by_ngrams, key=id_by_ngrams.get), 2)
    expected = [
        (id_by_ngrams[a], id_by_ngrams[b], jaccard(a, b))
        for a, b in pairs
        if jaccard(a, b) >= 0.8
    ]
    assert (300, 301, 0.8) in expected
    assert_same_rows(
        similar_pairs(
            create_documents_df(spark, rows), SimilarityConfig(tile_ngrams=700)
        ),
        expected,
    )


def test_keeps_one_document_per_cluster_with_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(60, seed) for seed in range(3))
    rows = [
        (None, a),
        (2, a),
        (2, a),
        (3, f"{a} more"),
        (3, b),
        (None, c),
        (5, None),
        (6, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [(2, a), *rows[4:]])


def test_empty_input_returns_no_clusters(spark):
    assert link_similar(create_documents_df(spark, [])).collect() == []


def test_finds_connected_component_roots_in_shuffled_chain(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(91, 90)] * 2
    roots_df = find_roots(table(spark, edges, "node long, root long"))
    assert_same_rows(roots_df, [(node, 0) for node in range(1, 40)] + [(91, 90)])
