"""Hashing and ragged-array steps on numpy arrays, shared by the tasks of all operators.

A ragged array is a flat array together with ``bounds``: row ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers. Different values stay different."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive hashes, by the position of its first."""
    count = max(len(hashes) - length + 1, 0)
    windows = hashes[:count].copy()
    for step in range(1, length):
        windows *= GOLDEN_RATIO_64
        windows += hashes[step : step + count]
    return mix64(windows)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of rows with the given sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each element of a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its size, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged array, zero for an empty row."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), kind)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=kind)
    return sums


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, in order. Spans that only touch stay apart."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts) + 1, bool)
    opens[1:-1] = starts[1:] >= reach[:-1]
    return starts[opens[:-1]], reach[opens[1:]]


class HashIndex:
    """A compact, read-only hash table over sorted, evenly spread 64-bit keys.

    The top bits of a key select a slot, which points at the first stored key with those bits.
    """

    def __init__(self, keys: np.ndarray):
        bits = len(keys).bit_length() + 1
        self._shift = 64 - bits
        self._slots = np.searchsorted(
            keys >> self._shift, np.arange(1 << bits, dtype=np.uint64)
        )
        self._slots = self._slots.astype(np.int32)
        self._keys = np.append(keys, np.uint64(2**64 - 1))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted key's first copy, or -1 if it is absent."""
        positions = self._slots[(wanted >> self._shift).view(np.int64)].astype(np.int64)
        probing = np.flatnonzero(self._keys[positions] < wanted)
        while len(probing):
            positions[probing] += 1
            probing = probing[self._keys[positions[probing]] < wanted[probing]]
        positions[
            (self._keys[positions] != wanted) | (positions == len(self._keys) - 1)
        ] = -1
        return positions
