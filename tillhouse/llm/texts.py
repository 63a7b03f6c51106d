"""Text batches stored as a single byte array, for vectorized word splitting and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, mix64, concat_ranges

# Lookup tables for ``bytes.translate``.
LOWERCASE_TABLE = bytes(range(256)).lower()
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))

_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as a ragged array of UTF-8 bytes."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column. Nulls are treated as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def joined(cls, texts: list[bytes]) -> "Texts":
        """Concatenate byte strings into a single batch."""
        return cls(
            np.frombuffer(b"".join(texts), np.uint8),
            sizes_to_offsets(list(map(len, texts))),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.to_arrow().to_numpy(zero_copy_only=False))

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def translated(self, table: bytes) -> "Texts":
        """Return the texts with each byte replaced by its entry in ``table``."""
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.bounds
        )

    def words(self, word_byte_table: bytes = NON_WHITESPACE_TABLE) -> "Words":
        """Split the texts into words: maximal runs of bytes that ``word_byte_table`` maps to 1."""
        is_word_byte = self.translated(word_byte_table).data.view(bool)
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        return Words(self, starts, np.flatnonzero(is_word_byte & is_boundary[1:]) + 1)

    def cut_before(self, split_mask: np.ndarray) -> "Words":
        """Split the texts before each byte where ``split_mask`` is true. No bytes are dropped."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return Words(self, offsets[:-1], offsets[1:])

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Remove the given byte spans, which must be sorted and must not cross text boundaries."""
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        cumulative_removed = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return Texts(self.data[keep_mask], self.bounds - cumulative_removed)


class Words:
    """Ordered byte spans within a batch of texts. ``bounds`` holds each text's word offsets."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray):
        self.texts = texts
        self.starts = starts
        self.ends = ends
        self.bounds = np.searchsorted(starts, texts.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts() - length + 1, 0)
        )

    def spelled(self, word_indices: np.ndarray | slice = slice(None)) -> Texts:
        """Return the bytes of the given words, as one text per word."""
        starts = self.starts[word_indices]
        sizes = self.ends[word_indices] - self.starts[word_indices]
        return Texts(
            self.texts.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words as a binary array, and each word's index into that array."""
        encoded = self.spelled().to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.append(self.texts.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]
        )

        long_word_indices = np.flatnonzero(sizes > 8)
        n_extra_blocks = (sizes[long_word_indices] - 1) // 8
        block_to_word = np.repeat(long_word_indices, n_extra_blocks)
        block_offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
        block_sizes = np.minimum(sizes[block_to_word] - block_offsets, 8)
        block_hashes = mix64(
            uint64_view[self.starts[block_to_word] + block_offsets]
            & _PREFIX_BYTE_MASKS[block_sizes]
        )
        hashes[long_word_indices] += np.add.reduceat(
            mix64(block_hashes + block_offsets.view(np.uint64)),
            sizes_to_offsets(n_extra_blocks)[:-1],
        )
        return mix64(hashes + sizes.view(np.uint64) * GOLDEN_RATIO_64)

    def positions(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text word spans to batch-wide start and end word indices."""
        text_offsets = np.repeat(
            self.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = spans.flatten().flatten()
        return starts.to_numpy() + text_offsets, ends.to_numpy() + text_offsets

    def without(self, start_indices: np.ndarray, end_indices: np.ndarray) -> Texts:
        """Return the texts with the given word spans and their trailing separators removed."""
        text_ends = self.texts.bounds[self.text_of(start_indices) + 1]
        next_word_starts = np.append(self.starts, len(self.texts.data))[end_indices]
        return self.texts.without(
            self.starts[start_indices], np.minimum(next_word_starts, text_ends)
        )
