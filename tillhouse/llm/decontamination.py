"""Detect and remove benchmark contamination in a training corpus without shuffling the corpus."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    HashIndex,
    merge_spans,
    concat_ranges,
    find_run_offsets,
    window_hashes,
)
from tillhouse.llm.tasks import (
    Columns,
    to_list_array,
    to_struct_array,
    annotate_rows,
    materialize_and_clean_shuffle,
)
from tillhouse.llm.texts import LOWERCASE_TABLE, Texts, Words

# After A-Z is lower-cased, a word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_BYTES = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds and the benchmark broadcast size limit.

    A window is ``window`` consecutive words of a benchmark item, or the whole item if shorter. A
    document is contaminated if matching windows cover at least ``1 / one_in`` of its words.
    Benchmarks with more than ``broadcast_bytes`` of text are matched in multiple passes.
    """

    window: int = 13
    one_in: int = 20
    broadcast_bytes: int = 16 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report benchmark contamination for each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Returns the document id, ``n_words``,
    ``n_hit``, ``spans``, ``item_ids`` and ``contaminated``. ``spans`` holds the matched words as
    zero-based ``[first, end)`` ranges. ``item_ids`` holds the matched item ids as sorted strings.

    Null or empty documents and items have no words. Items with a null id still match but are
    omitted from ``item_ids``. Duplicate items count once and duplicate documents are preserved.
    Other columns are ignored, texts may be of any length, and either DataFrame may be empty.
    """
    scanned_df = _scan_documents(documents, benchmark, rule, text_column)
    return scanned_df.select(F.col("row")[id_column].alias(id_column), "found.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Filter out contaminated documents, returning the rest unchanged with all their columns."""
    scanned_df = _scan_documents(documents, benchmark, rule, text_column)
    return scanned_df.filter(~F.col("found.contaminated")).select("row.*")


def cut_benchmark_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Return all documents with matched words and their trailing punctuation removed."""
    scanned_df = _scan_documents(documents, benchmark, rule, text_column)
    text = F.col("row")[text_column]
    spans = F.col("found.spans")
    text_to_clean = F.when(F.size(spans) > 0, text)
    cleaned_df = annotate_rows(
        scanned_df, _remove_spans, "text binary", text_to_clean, spans
    )
    cleaned_df = cleaned_df.select(
        "row.*", F.col("found.text").cast("string").alias("left")
    )
    cleaned_text = F.when(F.size(spans) > 0, F.col("left")).otherwise(text)
    return cleaned_df.select(
        F.col("row").withField(text_column, cleaned_text).alias("row")
    ).select("row.*")


class _WindowIndex:
    """Hash index of distinct fixed-length windows, with their word offsets and benchmark items."""

    def __init__(
        self, words: Words, word_ids: np.ndarray, starts: np.ndarray, length: int
    ):
        hashes = window_hashes(words.hashes(), length)[starts]
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = hashes[1:] != hashes[:-1]
        for offset in range(length):
            is_boundary[1:-1] |= (
                word_ids[starts[1:] + offset] != word_ids[starts[:-1] + offset]
            )

        self.length = length
        self.item_bounds = np.flatnonzero(is_boundary).astype(np.int32)
        self.items = words.text_of(starts).astype(np.int32)
        self.starts = starts[is_boundary[:-1]].astype(np.int32)
        hashes = hashes[is_boundary[:-1]]
        self.hash_bounds = find_run_offsets(hashes).astype(np.int32)
        self.hashes = HashIndex(hashes[self.hash_bounds[:-1]])

    def candidates(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and window index of every hash match, as parallel arrays."""
        positions = words.window_starts(self.length)
        slots = self.hashes.find(window_hashes(hashes, self.length)[positions])
        positions = positions[slots >= 0]
        slots = slots[slots >= 0]
        window_counts = self.hash_bounds[slots + 1] - self.hash_bounds[slots]
        return np.repeat(positions, window_counts), concat_ranges(
            self.hash_bounds[slots], window_counts
        )


class _BenchmarkIndex:
    """Window indexes for a set of benchmark items, plus the words used to verify hash matches."""

    def __init__(self, items: pa.Table, window: int):
        words = _normalize_words(Texts.of(items["text"]))
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary, word_ids = words.distinct()
        self.word_ids = word_ids.astype(np.int32)
        word_counts = words.counts()
        starts_by_length = {window: words.window_starts(window)}
        starts_by_length |= {
            length: words.bounds[:-1][word_counts == length]
            for length in range(1, window)
        }
        self.sets = [
            _WindowIndex(words, word_ids, starts, length)
            for length, starts in starts_by_length.items()
            if len(starts)
        ]

    def match(
        self, words: Words
    ) -> tuple[list[np.ndarray], list[np.ndarray], list[pa.Table]]:
        """Return verified matches as start and end word offsets and ``(text, item_id)`` tables."""
        hashes = words.hashes()
        starts, ends, match_tables = [], [], []
        for index in self.sets:
            positions, window_ids = index.candidates(words, hashes)
            for offset in range(index.length):
                expected = self.vocabulary.take(
                    self.word_ids[index.starts[window_ids] + offset]
                )
                is_match = pc.equal(
                    words.spelled(positions + offset).to_arrow(), expected
                )
                is_match = is_match.to_numpy(zero_copy_only=False)
                positions = positions[is_match]
                window_ids = window_ids[is_match]
            starts.append(positions)
            ends.append(positions + index.length)

            text_indices, window_ids = np.unique(
                [words.text_of(positions), window_ids], axis=1
            )
            item_counts = (
                index.item_bounds[window_ids + 1] - index.item_bounds[window_ids]
            )
            item_ids = self.item_ids.take(
                index.items[concat_ranges(index.item_bounds[window_ids], item_counts)]
            )
            match_tables.append(
                pa.table(
                    {"text": np.repeat(text_indices, item_counts), "item_id": item_ids}
                )
            )
        return starts, ends, match_tables


_CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, spans array<struct<first: long, end: long>>,"
    " item_ids array<string>, contaminated boolean"
)


def _scan_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig,
    text_column: str,
) -> DataFrame:
    """Return each document as ``row`` and its matches, accumulated across passes, as ``found``."""
    sc = documents.sparkSession.sparkContext
    items_df = materialize_and_clean_shuffle(
        benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    )
    total_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))
    ).first()[0]
    num_passes = max(math.ceil((total_bytes or 0) / rule.broadcast_bytes), 1)

    scanned_df = documents.select(
        F.struct("*").alias("row"),
        F.lit(None).cast(f"struct<{_CONTAMINATION_SCHEMA}>").alias("found"),
    )
    for pass_index in range(num_passes):
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_index
        )
        index = sc.broadcast(_BenchmarkIndex(shard_df.toArrow(), rule.window))
        input_columns = (
            F.col("row")[text_column],
            F.col("found.spans"),
            F.col("found.item_ids"),
        )
        scanned_df = annotate_rows(
            scanned_df,
            partial(_scan_batch, index, rule.one_in),
            _CONTAMINATION_SCHEMA,
            *input_columns,
        )
        scanned_df = scanned_df.select("row.row", "found")
        if pass_index < num_passes - 1:
            scanned_df = materialize_and_clean_shuffle(scanned_df)
            index.destroy()
    return scanned_df


def _scan_batch(
    index: Broadcast, one_in: int, texts: Texts, spans: pa.Array, item_ids: pa.Array
) -> Columns:
    words = _normalize_words(texts)
    starts, ends, match_tables = index.value.match(words)
    previous_starts, previous_ends = words.positions(spans)
    starts, ends = merge_spans(
        np.concatenate([previous_starts, *starts]),
        np.concatenate([previous_ends, *ends]),
    )
    text_indices = words.text_of(starts)
    hit_counts = np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
    relative_spans = to_struct_array(
        first=starts - words.bounds[text_indices], end=ends - words.bounds[text_indices]
    )

    previous_matches = pa.table(
        {"text": pc.list_parent_indices(item_ids), "item_id": item_ids.flatten()}
    )
    matches = (
        pa.concat_tables([previous_matches, *match_tables])
        .drop_null()
        .group_by(["text", "item_id"])
    )
    matches = matches.aggregate([]).sort_by(
        [("text", "ascending"), ("item_id", "ascending")]
    )
    text_range = np.arange(len(texts) + 1)
    item_offsets = np.searchsorted(matches["text"].to_numpy(), text_range)
    return {
        "n_words": words.counts(),
        "n_hit": hit_counts,
        "spans": to_list_array(
            relative_spans, np.searchsorted(text_indices, text_range)
        ),
        "item_ids": to_list_array(matches["item_id"].combine_chunks(), item_offsets),
        "contaminated": (hit_counts > 0) & (one_in * hit_counts >= words.counts()),
    }


def _remove_spans(texts: Texts, spans: pa.Array) -> Columns:
    words = texts.words(_WORD_BYTES)
    return {"text": words.without(*words.positions(spans)).to_arrow()}


def _normalize_words(texts: Texts) -> Words:
    return texts.translated(LOWERCASE_TABLE).words(_WORD_BYTES)
