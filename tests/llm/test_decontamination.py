import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, table
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    ContaminationConfig,
    cut_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from tillhouse.llm.texts import Texts, Words

LONG = generate_text(30, 100)
EXACT = generate_text(13, 101)
BENCHMARK_ITEMS = [
    (9, LONG),
    (10, LONG),
    (10, LONG),
    (2, EXACT),
    (3, "Red, Fox"),
    (4, "?!"),
    (5, None),
]
BENCHMARK_ITEMS += [(None, "nameless"), (6, "Élan")]
ROWS = make_edge_case_rows() + [
    (
        100,
        f"{generate_text(20, 2)} {LONG.upper().replace(' ', ' - ')} {generate_text(20, 3)}",
    ),
    (101, " ".join(LONG.split()[:12])),
    (102, f"{EXACT} {generate_text(247, 4)}"),
    (103, f"{generate_text(248, 5)} {EXACT}"),
    (104, "A red_fox, red fox! Nameless élan, Élan."),
    (105, "red"),
    (106, "fox"),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return add_conflicting_columns(table(spark, items, "item_id long, text string"))


def normalize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(doc_id, text):
    words = normalize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = normalize_words(item_text)
        ngram_size = min(len(item_words), 13)
        item_ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for i in range(len(words) - ngram_size + 1):
            if tuple(words[i : i + ngram_size]) in item_ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(item_id)
    sorted_item_ids = sorted(
        str(item_id) for item_id in matched_item_ids if item_id is not None
    )
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(matched_positions),
        sorted_item_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 200])
def test_contamination_matches_brute_force_in_single_or_multiple_passes(
    spark, broadcast_bytes
):
    config = ContaminationConfig(broadcast_bytes=broadcast_bytes)
    results = find_contamination(
        create_documents_df(spark, ROWS, 1), create_benchmark_df(spark), config
    ).collect()
    assert_same_rows(
        [
            (*row[:3], [i for span in row.spans for i in range(*span)], *row[4:])
            for row in results
        ],
        [brute_force_contamination(*row) for row in ROWS],
    )
    assert {row.doc_id for row in results if row.contaminated} == {100, 102, 104}


def test_hash_collisions_do_not_cause_false_matches():
    items = pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]})
    with patch.object(Words, "hashes", lambda words: np.zeros(len(words), np.uint64)):
        index = decontamination._BenchmarkIndex(items, 2)
        match_starts, _, matched_items = index.match(
            Texts.joined([b"a d c d b a"]).words()
        )
    assert match_starts[0].tolist() == [2] and matched_items[0][
        "item_id"
    ].to_pylist() == ["2"]


def test_removes_contaminated_documents_or_only_matching_spans(spark):
    docs_df = create_documents_df(spark, ROWS)
    filtered_df = drop_contaminated(docs_df, create_benchmark_df(spark))
    assert_same_rows(
        filtered_df, docs_df.filter("doc_id IS NULL OR doc_id NOT IN (100, 102, 104)")
    )

    cleaned_df = cut_benchmark_spans(docs_df, create_benchmark_df(spark))
    cleaned_texts = {
        100: f"{generate_text(20, 2)} {generate_text(20, 3)}",
        102: generate_text(247, 4),
        103: generate_text(248, 5) + " ",
    }
    cleaned_texts[104] = "A élan, "
    assert cleaned_df.columns == filtered_df.columns == docs_df.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(doc_id, cleaned_texts.get(doc_id, text)) for doc_id, text in ROWS],
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark)
        ).collect()
        == []
    )
    result_df = find_contamination(
        create_documents_df(spark, [(1, LONG)]), create_benchmark_df(spark, [])
    )
    assert_same_rows(result_df, [(1, 30, 0, [], [], False)])
