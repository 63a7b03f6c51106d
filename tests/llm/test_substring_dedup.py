import random
from collections import Counter

import pytest

from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows
from tillhouse.llm.substring_dedup import (
    compute_window_lengths,
    remove_repeats,
    compute_chunk_bytes,
    without_repeats,
)


def brute_force_dedup(rows, window):
    words_per_doc = [(text or "").encode().split() for _, text in rows]
    ngrams_per_doc = [
        list(zip(*(words[offset:] for offset in range(window))))
        for words in words_per_doc
    ]
    ngram_counts = Counter(
        ngram for doc_ngrams in ngrams_per_doc for ngram in doc_ngrams
    )
    for (doc_id, _), words, doc_ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        duplicate_starts = [
            i for i, ngram in enumerate(doc_ngrams) if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), sorted(
            removed_positions
        ), remaining_words


def expand_result_spans(result_df):
    for row in result_df.collect():
        removed_positions = [i for span in row.spans for i in range(*span)]
        yield *row[:3], removed_positions, (row.kept_text or "").encode().split()


def test_window_lengths_double_up_to_full_window():
    assert compute_window_lengths(35, 8) == [9, 18, 35]
    assert compute_window_lengths(8, 1) == [1, 2, 4, 8]
    assert compute_window_lengths(5, 8) == [5]


@pytest.mark.parametrize("chunk_bytes", [1, 4 << 20])
def test_dedup_matches_brute_force_within_and_across_chunks(spark, chunk_bytes):
    at_threshold = generate_text(35, 2)
    below_threshold = generate_text(34, 3)
    overlap_words = generate_text(35, 4).split()
    rows = make_edge_case_rows() + [
        (100, f"{at_threshold}\n{generate_text(9, 5)} {below_threshold}"),
        (101, f"{below_threshold} {generate_text(9, 6)}\t{at_threshold}"),
        (102, f"{generate_text(40, 7)} twice {generate_text(40, 7)}"),
        (103, at_threshold.upper()),
        (104, " ".join(overlap_words)),
        (105, " ".join(overlap_words[:34])),
        (106, " ".join(overlap_words[1:])),
        *[(107, generate_text(50, 8))] * 2,
        (107, generate_text(50, 9)),
        (None, at_threshold),
    ]
    result_df = remove_repeats(
        create_documents_df(spark, rows), chunk_bytes=chunk_bytes
    )
    assert_same_rows(expand_result_spans(result_df), brute_force_dedup(rows, 35))


@pytest.mark.parametrize("window", [1, 11])
def test_dedup_matches_brute_force_with_many_short_duplicates(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(60)]
    result_df = remove_repeats(
        create_documents_df(spark, rows), window, shortest_level=1, chunk_bytes=500
    )
    assert_same_rows(expand_result_spans(result_df), brute_force_dedup(rows, window))


def test_dedup_preserves_columns_and_whitespace_and_drops_emptied_documents(spark):
    rows = [(1, " x\n\na b c  y\tz\n"), (2, "a b c"), (3, None), (4, ""), (5, "a  b\n")]
    docs_df = create_documents_df(spark, rows)
    cleaned_df = without_repeats(docs_df, window=3)
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [(1, " x\n\ny\tz\n"), *rows[2:]]
    )


def test_dedup_is_noop_without_candidates_or_rows(spark):
    text = generate_text(99, 1)
    assert_same_rows(
        remove_repeats(create_documents_df(spark, [(1, text)])), [(1, 99, 0, [], text)]
    )
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_chunk_bucket_pair_count_scales_linearly_with_corpus_size():
    small_count, large_count = (
        (size / compute_chunk_bytes(size)) ** 2 for size in (10**9, 30 * 10**9)
    )
    assert large_count / small_count == pytest.approx(30, rel=1e-3)
    assert compute_chunk_bytes(10**15) <= 32 << 20
