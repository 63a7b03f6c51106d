"""Exact substring deduplication across a corpus, using prefix doubling.

A window can be a duplicate only if both of its halves are, so only short windows are counted over
the whole corpus. Duplicates are extended to twice the length and counted again, until the full
window length is reached or no candidates remain. A longer window's hash is computed from the hashes
of its halves (Karp, Miller and Rosenberg, 1972), so later levels never read the text.

Documents are processed in chunks of bounded size. At each level, a chunk shuffles its candidates to
hash buckets, and each bucket returns those that occur more than once. A window duplicated within
its chunk is resolved locally and only one representative is sent to its hash bucket, so a very
common passage cannot cause skew. Candidates are shuffled as packed records, with one message row
per chunk and bucket.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    merge_spans,
    mix64,
    row_sums,
    find_run_offsets,
    window_hashes,
)
from tillhouse.llm.tasks import (
    Columns,
    to_list_array,
    to_struct_array,
    annotate_rows,
    map_batches,
    map_groups,
    row_key,
    materialize_and_clean_shuffle,
    estimate_shuffle_partitions,
    iter_text_batches,
)
from tillhouse.llm.texts import Texts
from tillhouse.operators.joins import skew_join

# A window is stored as its first word's position in the chunk and the hash of its words. The high
# 16 bits of the position are stored separately in ``pages``, where their long runs compress well.
_WINDOW_DTYPE = np.dtype([("at", "<u2"), ("name", "<u8")])

# One row per chunk holds the document index: each document's key and first word position.
_MESSAGE_SCHEMA = (
    "bucket int, chunk long, settled boolean, windows binary, pages binary,"
    " keys array<binary>, firsts array<long>"
)

_SPANS_SCHEMA = "key binary, spans array<struct<first: long, end: long>>"

_MIN_CHUNK_BYTES = 4 << 20
_MAX_CHUNK_BYTES = 32 << 20
_TEXT_BYTES_PER_MESSAGE = 24 << 10
_RESOLVED_WINDOWS_PER_MESSAGE = 1024


def remove_repeats(
    documents: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
    shortest_level: int = 8,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Remove duplicate passages and report what was removed from each document.

    Returns each document's id with ``n_words``, ``n_removed``, removed ``spans`` and ``kept_text``.

    Words are split on ASCII whitespace. A word is removed, along with its trailing whitespace, if
    it is part of a sequence of ``window`` words that also occurs at another position in any
    document; no copy is kept. Spans are zero-based word ranges from ``first`` (inclusive) to
    ``end`` (exclusive). Windows are compared by 64-bit hash. ``shortest_level`` and ``chunk_bytes``
    affect only performance.

    A null text has no words and stays null; a text shorter than the window is unchanged. Duplicate
    rows count as copies of each other and are all returned. Ids may be null or duplicated, other
    columns are ignored, texts may be of any length, and the input may be empty.
    """
    deduped_df = _deduplicate_substrings(
        documents, window, id_column, text_column, shortest_level, chunk_bytes
    )
    return deduped_df.select(F.col("row")[id_column].alias(id_column), "found.*")


def without_repeats(
    documents: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate the text as in ``remove_repeats``, dropping documents that lose every word."""
    deduped_df = _deduplicate_substrings(documents, window, id_column, text_column)
    n_removed = F.col("found.n_removed")
    n_words = F.col("found.n_words")
    updated_row = F.col("row").withField(text_column, F.col("found.kept_text"))
    retained_df = deduped_df.where((n_removed == 0) | (n_removed < n_words))
    return retained_df.select(updated_row.alias("row")).select("row.*")


def compute_window_lengths(window: int, shortest_level: int) -> list[int]:
    """Return the window length of each level, shortest first. Halves of an odd length overlap."""
    lengths = [window]
    while lengths[0] > 1 and math.ceil(lengths[0] / 2) >= shortest_level:
        lengths.insert(0, math.ceil(lengths[0] / 2))
    return lengths


def compute_chunk_bytes(total_bytes: int) -> int:
    """Return the target bytes of text per chunk and per bucket.

    Every chunk sends a message to every bucket. Both sizes scale with the square root of
    ``total_bytes``, capped by what a task can hold, so the message count grows only linearly.
    """
    return min(
        max(math.isqrt(total_bytes * _TEXT_BYTES_PER_MESSAGE), _MIN_CHUNK_BYTES),
        _MAX_CHUNK_BYTES,
    )


def _deduplicate_substrings(
    documents: DataFrame,
    window: int,
    id_column: str,
    text_column: str,
    shortest_level: int = 8,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Return each document as ``row``, with its counts, spans and remaining text as ``found``."""
    keyed_df = documents.select(
        F.struct("*").alias("row"), row_key(id_column, text_column).alias("key")
    )
    text = F.col("row")[text_column]
    texts = keyed_df.select("key", text.alias("text"))
    spans_df = _find_duplicate_spans(
        texts, compute_window_lengths(window, shortest_level), chunk_bytes
    )

    joined_df = skew_join(keyed_df, spans_df, ["key"], "left")
    result_schema = "n_words long, n_removed long, kept binary"
    annotated_df = annotate_rows(
        joined_df, _remove_spans, result_schema, text, F.col("spans")
    )
    result_struct = F.struct(
        "n_words",
        "n_removed",
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(F.col("kept").cast("string"), text).alias("kept_text"),
    )
    return annotated_df.select("row.*", "found.*").select(
        "row", result_struct.alias("found")
    )


def _find_duplicate_spans(
    texts: DataFrame, lengths: list[int], chunk_bytes: int | None
) -> DataFrame:
    """Return the duplicate ``spans`` per ``key``, omitting keys that have none."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    target_bytes = compute_chunk_bytes(total_bytes)
    num_partitions = estimate_shuffle_partitions(
        texts.sparkSession, total_bytes, target_bytes
    )
    buckets = num_partitions * max(
        math.ceil(total_bytes / (num_partitions * target_bytes)), 1
    )

    def find_duplicates(candidates_df: DataFrame) -> DataFrame:
        partitioned_df = candidates_df.repartitionById(num_partitions, "bucket")
        return materialize_and_clean_shuffle(
            map_groups(
                partitioned_df, "bucket", _filter_duplicate_windows, _MESSAGE_SCHEMA
            )
        )

    # Sort so that a retried task produces exactly the same chunks.
    first_level = partial(
        _emit_initial_windows, lengths[0], buckets, chunk_bytes or target_bytes
    )
    duplicates_df = find_duplicates(
        map_batches(texts.sortWithinPartitions("key"), first_level, _MESSAGE_SCHEMA)
    )
    for prev_length, next_length in zip(lengths, lengths[1:]):
        if duplicates_df.where(F.length("windows") > 0).isEmpty():
            break
        next_level = partial(_extend_windows, next_length - prev_length, buckets)
        duplicates_df = find_duplicates(
            map_groups(duplicates_df, "chunk", next_level, _MESSAGE_SCHEMA)
        )

    spans_df = map_groups(
        duplicates_df, "chunk", partial(_windows_to_spans, lengths[-1]), _SPANS_SCHEMA
    )
    return materialize_and_clean_shuffle(spans_df.dropDuplicates(["key"]))


def _emit_initial_windows(
    length: int, buckets: int, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, (batch, texts) in enumerate(
        iter_text_batches(batches, chunk_bytes), first_chunk_id
    ):
        words = texts.words()
        positions = words.window_starts(length)
        hashes = window_hashes(words.hashes(), length)[positions]
        # Leave a one-position gap between documents so windows cannot extend across a boundary.
        positions += np.repeat(
            np.arange(len(texts)), np.maximum(words.counts() - length + 1, 0)
        )
        list_offsets = np.array([0, len(texts)])
        doc_index = {
            "keys": to_list_array(batch["key"], list_offsets),
            "firsts": to_list_array(
                words.bounds[:-1] + np.arange(len(texts)), list_offsets
            ),
        }
        yield from _partition_windows(
            chunk_id, doc_index, buckets, positions, hashes, hashes
        )


def _extend_windows(shift: int, buckets: int, parcels: pa.Table) -> Iterator[Columns]:
    """Merge duplicate windows ``shift`` words apart if all windows between are duplicates too."""
    chunk_id, doc_index, positions, hashes = _merge_chunk_messages(parcels)
    left_indices = np.flatnonzero(
        positions[shift:] - positions[: max(len(positions) - shift, 0)] == shift
    )
    left_hashes = hashes[left_indices]
    right_hashes = hashes[left_indices + shift]
    # Bucketing on a second hash adds effective bits to the window hash, reducing collisions.
    hashes = mix64(left_hashes * GOLDEN_RATIO_64 + right_hashes)
    bucket_hashes = mix64(right_hashes * GOLDEN_RATIO_64 + left_hashes)
    yield from _partition_windows(
        chunk_id, doc_index, buckets, positions[left_indices], hashes, bucket_hashes
    )


def _partition_windows(
    chunk_id: int,
    doc_index: Columns,
    buckets: int,
    positions: np.ndarray,
    hashes: np.ndarray,
    bucket_hashes: np.ndarray,
) -> Iterator[Columns]:
    """Yield a chunk's messages, routing each distinct window to its hash bucket.

    The document index and locally resolved duplicates pass through randomly chosen buckets.
    """

    def build_messages(
        indices: np.ndarray,
        offsets: np.ndarray,
        target_buckets: np.ndarray,
        is_resolved: bool,
    ) -> Columns:
        constants = {
            "chunk": chunk_id,
            "settled": is_resolved,
            "keys": None,
            "firsts": None,
        }
        metadata = {
            name: pa.repeat(value, len(target_buckets))
            for name, value in constants.items()
        }
        return (
            metadata
            | {"bucket": target_buckets}
            | _pack_windows(positions[indices], hashes[indices], offsets)
        )

    codes, unique_hashes = pd.factorize(hashes)
    resolved_indices = np.flatnonzero(np.bincount(codes, minlength=1)[codes] > 1)
    offsets = np.append(
        np.arange(0, len(resolved_indices), _RESOLVED_WINDOWS_PER_MESSAGE),
        len(resolved_indices),
    )
    random_buckets = np.random.default_rng(chunk_id).integers(
        buckets, size=len(offsets)
    )
    yield build_messages(
        resolved_indices[:0], np.zeros(2, np.int64), random_buckets[:1], True
    ) | doc_index
    yield build_messages(resolved_indices, offsets, random_buckets[1:], True)

    representatives = np.empty(len(unique_hashes), np.int64)
    representatives[codes] = np.arange(len(codes))
    bucket_hashes = (bucket_hashes[representatives] % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_hashes, kind="stable")
    offsets = find_run_offsets(bucket_hashes[order])
    yield build_messages(
        representatives[order], offsets, bucket_hashes[order[offsets[:-1]]], False
    )


def _filter_duplicate_windows(parcels: pa.Table) -> Iterator[Columns]:
    """Keep windows that occur in multiple chunks, and pass resolved messages through."""
    positions, hashes, offsets = _unpack_windows(parcels)
    is_resolved = parcels["settled"].to_numpy()
    is_duplicate = pd.Series(hashes).duplicated(
        keep=False
    ).to_numpy() | is_resolved.repeat(np.diff(offsets))
    duplicate_counts = row_sums(is_duplicate, offsets)
    should_emit = is_resolved | (duplicate_counts > 0)
    metadata = parcels.drop_columns(["windows", "pages"]).filter(should_emit)
    packed_windows = _pack_windows(
        positions[is_duplicate],
        hashes[is_duplicate],
        sizes_to_offsets(duplicate_counts[should_emit]),
    )
    yield packed_windows | {
        name: metadata[name].combine_chunks() for name in metadata.column_names
    }


def _windows_to_spans(length: int, parcels: pa.Table) -> Iterator[Columns]:
    _, doc_index, positions, _ = _merge_chunk_messages(parcels)
    doc_starts = doc_index["firsts"].flatten().to_numpy()
    starts, ends = merge_spans(positions, positions + length)
    span_to_doc = np.searchsorted(doc_starts, starts, "right") - 1
    offsets = find_run_offsets(span_to_doc)
    relative_spans = to_struct_array(
        first=starts - doc_starts[span_to_doc], end=ends - doc_starts[span_to_doc]
    )
    keys = doc_index["keys"].flatten().take(span_to_doc[offsets[:-1]])
    yield {"key": keys, "spans": to_list_array(relative_spans, offsets)}


def _merge_chunk_messages(
    parcels: pa.Table,
) -> tuple[int, Columns, np.ndarray, np.ndarray]:
    """Return a chunk's id, its document index, and its duplicate windows' positions and hashes."""
    index_rows = parcels.select(["keys", "firsts"]).drop_null()
    doc_index = {
        name: index_rows[name].combine_chunks() for name in index_rows.column_names
    }
    positions, hashes, _ = _unpack_windows(parcels)
    positions, unique_indices = np.unique(positions, return_index=True)
    return parcels["chunk"][0].as_py(), doc_index, positions, hashes[unique_indices]


def _pack_windows(
    positions: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
) -> Columns:
    windows = np.empty(len(positions), _WINDOW_DTYPE)
    windows["at"], windows["name"] = positions & 0xFFFF, hashes
    return {
        column: Texts(values.view(np.uint8), offsets * values.itemsize).to_arrow()
        for column, values in {
            "windows": windows,
            "pages": (positions >> 16).astype("<u2"),
        }.items()
    }


def _unpack_windows(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    windows = Texts.of(parcels["windows"]).data.view(_WINDOW_DTYPE)
    pages = Texts.of(parcels["pages"])
    positions = pages.data.view("<u2").astype(np.int64) << 16 | windows["at"]
    return positions, windows["name"], pages.bounds // 2


def _remove_spans(texts: Texts, spans: pa.Array) -> Columns:
    words = texts.words()
    starts, ends = words.positions(spans)
    n_removed = np.bincount(words.text_of(starts), ends - starts, len(texts)).astype(
        np.int64
    )
    kept_text = pc.if_else(n_removed > 0, words.without(starts, ends).to_arrow(), None)
    return {"n_words": words.counts(), "n_removed": n_removed, "kept": kept_text}
