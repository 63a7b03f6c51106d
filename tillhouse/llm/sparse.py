"""Sparse feature vectors for a batch of documents, used by both classifiers."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    find_run_offsets,
)
from tillhouse.llm.tasks import Columns, to_list_array

SPARSE_SCHEMA = "features array<int>, weights array<float>"


@dataclass(frozen=True)
class SparseRows:
    """Each row's distinct ``features`` and their ``weights``, in compressed sparse row format."""

    features: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counted(
        cls, keys: np.ndarray, num_rows: int, feature_bits: int
    ) -> "SparseRows":
        """Count feature occurrences from keys packed as ``row_index << feature_bits | feature``."""
        keys = np.sort(keys)
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]].astype(np.int64)
        row_offsets = np.searchsorted(keys, np.arange(num_rows + 1) << feature_bits)
        return cls(
            keys & ((1 << feature_bits) - 1),
            np.diff(run_offsets).astype(np.float32),
            row_offsets,
        )

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "SparseRows":
        """Build sparse rows from a record batch in the format produced by ``columns``."""
        return cls(
            batch["features"].flatten().to_numpy().astype(np.int64),
            batch["weights"].flatten().to_numpy(),
            sizes_to_offsets(batch["features"].value_lengths().to_numpy()),
        )

    def columns(self) -> Columns:
        """Convert the rows to Arrow columns matching ``SPARSE_SCHEMA``."""
        return {
            "features": to_list_array(self.features, self.bounds),
            "weights": to_list_array(self.weights, self.bounds),
        }

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in pairwise(self.bounds.tolist()):
            yield self.features[start:end], self.weights[start:end]

    def to_unit_length(self, weights: np.ndarray) -> "SparseRows":
        """Return a copy with the given positive ``weights``, L2-normalised per row."""
        norms = np.sqrt(row_sums(weights * weights, self.bounds)).astype(np.float32)
        return replace(self, weights=weights / np.repeat(norms, np.diff(self.bounds)))

    def extended(self, features: np.ndarray, weights: np.ndarray) -> "SparseRows":
        """Return a copy with a fixed number of features appended per row, given as two matrices."""
        sizes = np.diff(self.bounds)
        offsets = sizes_to_offsets(sizes + features.shape[1])
        existing_indices = concat_ranges(offsets[:-1], sizes)
        new_indices = (offsets[:-1] + sizes)[:, None] + np.arange(features.shape[1])
        result = SparseRows(
            np.zeros(offsets[-1], np.int64), np.zeros(offsets[-1], np.float32), offsets
        )
        result.features[existing_indices], result.features[new_indices] = (
            self.features,
            features,
        )
        result.weights[existing_indices], result.weights[new_indices] = (
            self.weights,
            weights,
        )
        return result
