import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.arrays import HashIndex, merge_spans, window_hashes
from tillhouse.llm.tasks import iter_text_batches
from tillhouse.llm.texts import Texts

text_lists = st.lists(st.none() | st.text("ab \né\x00", max_size=40), max_size=8)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(text_lists)
def test_words_match_whitespace_split_and_hash_consistently(texts):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    expected = [(text or "").encode().split() for text in texts]
    assert words.counts().tolist() == list(map(len, expected))
    assert list(words.spelled()) == sum(expected, [])
    pairs = set(zip(words.spelled(), words.hashes().tolist()))
    assert len(pairs) == len(set(words.spelled())) == len(set(words.hashes().tolist()))


def test_long_words_with_swapped_chunks_have_distinct_hashes():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    words = Texts.joined(
        [f"{a}{b}{c} {a}{c}{b} {b}{a}{c} {a}{b}{c}\0".encode()]
    ).words()
    assert len(set(words.hashes().tolist())) == 4


def test_window_hashes_depend_on_order():
    hashes = window_hashes(np.array([1, 2, 1, 2], np.uint64), 2)
    assert hashes[0] == hashes[2] != hashes[1]
    assert len(window_hashes(np.array([1], np.uint64), 3)) == 0


@no_deadline
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_index_finds_only_indexed_keys(keys, probes):
    keys = sorted(keys)
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probes, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probes
    ]


def test_merges_overlapping_but_not_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 3, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 5, 9], [5, 7, 10])


def test_batches_are_bounded_by_bytes_and_preserve_row_count():
    batch = pa.record_batch(
        {"text": ["x" * 5000, None, *["y" * 100] * 50, *[""] * 500]}
    )
    text_batches = [texts for _, texts in iter_text_batches([batch], 1000)]
    assert sum(map(len, text_batches)) == len(batch)
    assert len(text_batches[0]) == 1
    assert all(
        len(texts.data) <= 1100 and len(texts) < 20 for texts in text_batches[1:]
    )
