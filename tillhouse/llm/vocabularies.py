"""Load tokenizers and split texts into pre-tokens that can be encoded independently and cached."""

import hashlib
import os
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import sizes_to_offsets, concat_ranges, row_sums
from tillhouse.llm.texts import Texts, Words

Built = TypeVar("Built")

_SPACE_MARKER = "▁".encode()

# Appending this protobuf field to a SentencePiece model disables its normaliser: no character
# map, no leading space, no whitespace collapsing.
_WITHOUT_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_PROBE_TEXT = "It's a test,  isn't it?\n\nNew line:\tcafé 12,345.6 (x+y)... done. \r\n 終わり end "

# Per-text overhead in ``tokenizers`` costs as much as encoding a word, so words are joined in runs.
_PLAIN_WORD_PATTERN = r"^[ \n]\pL+$"
_WORDS_PER_RUN = 32


class Vocabulary:
    """A tokenizer that encodes a text by concatenating the token ids of its pre-tokens."""

    size: int

    # For each byte pair, whether a text can be split between them without changing its token ids.
    separable: np.ndarray

    def pre_tokens(self, texts: Texts) -> Words:
        """Split the texts into pre-tokens at every safe boundary."""
        byte_pairs = texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        split_mask = np.zeros(len(texts.data), bool)
        split_mask[1:] = self.separable.ravel().take(byte_pairs)
        return texts.cut_before(split_mask)

    def encode(self, pre_tokens: list[bytes]) -> list[list[int]]:
        """Return the token ids of each pre-token, using the underlying tokenizer library."""
        raise NotImplementedError

    def encode_ragged(self, pre_tokens: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the output of ``encode`` as a ragged array of token ids and offsets."""
        encoded = self.encode(list(pre_tokens))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ids, sizes_to_offsets(list(map(len, encoded)))

    def _keep_together(self, pieces: Iterable[bytes]) -> None:
        for pair in {pair for piece in pieces for pair in pairwise(piece)}:
            self.separable[pair] = False


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model with byte fallback. Texts are split at boundaries no piece can span.

    ``spellings`` maps each token id to its bytes, with plain spaces. ``ordinary`` lists the ids of
    non-special pieces, and ``byte_ids`` maps each byte to its fallback id.
    """

    def __init__(self, content: bytes):
        self.model = model = SentencePieceProcessor(model_proto=content)
        self._bare = SentencePieceProcessor(model_proto=content + _WITHOUT_NORMALISER)
        self.size = model.vocab_size()
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise ValueError("the SentencePiece model has no byte fallback")

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.ordinary = [
            i for i in range(self.size) if not any(check(i) for check in special_checks)
        ]
        self.spellings = [b""] * self.size
        self.spellings[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for token_id in self.ordinary:
            self.spellings[token_id] = (
                model.id_to_piece(token_id).encode().replace(_SPACE_MARKER, b" ")
            )
        for byte, token_id in enumerate(self.byte_ids):
            self.spellings[token_id] = bytes([byte])

        self.separable = np.ones((256, 256), bool)
        self.separable[:, 0x80:0xC0] = False
        self._keep_together(self.spellings[token_id] for token_id in self.ordinary)

    def pre_tokens(self, texts: Texts) -> Words:
        normalised = [
            self.model.normalize(text).replace(_SPACE_MARKER, b" ") for text in texts
        ]
        return super().pre_tokens(Texts.joined(normalised))

    def encode(self, pre_tokens: list[bytes]) -> list[list[int]]:
        return self._bare.encode(pre_tokens, num_threads=1) if pre_tokens else []


class JsonVocabulary(Vocabulary):
    """A tokenizer loaded from a ``tokenizers`` JSON file. Texts are split at word boundaries.

    This suits tokenizers that pre-tokenize on whitespace and punctuation. If splitting changes the
    token ids of a probe text, it is disabled and texts are encoded whole.
    """

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = max(self._tokenizer.get_vocab().values()) + 1

        self.separable = np.zeros((256, 256), bool)
        self.separable[:, list(b" \n")] = True
        whitespace = "".join(filter(str.isspace, map(chr, range(0x3001))))
        if self.encode([b" \t\r\n"]) != [[]]:
            self.separable[[char.encode()[-1] for char in whitespace]] = False
        letters = string.ascii_letters.encode()
        punctuation = string.punctuation.replace("'", "").encode()
        self.separable[np.ix_(list(letters), list(punctuation))] = True
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._keep_together(token.content.encode() for token in added_tokens)

        probe = " ".join(
            [
                _PROBE_TEXT,
                *(token.content for token in added_tokens),
                *whitespace,
                _PROBE_TEXT,
            ]
        ).encode()
        encoded_parts = self.encode(
            list(self.pre_tokens(Texts.joined([probe])).spelled())
        )
        if list(chain.from_iterable(encoded_parts)) != self.encode([probe])[0]:
            self.separable[:] = False
        self._ends_word = self._word_ends()

    def encode(self, pre_tokens: list[bytes]) -> list[list[int]]:
        texts = [text.decode(errors="replace") for text in pre_tokens]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode_ragged(self, pre_tokens: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens, joining plain words in runs if end-of-word ids can separate them."""
        if not self._ends_word.any():
            return super().encode_ragged(pre_tokens)
        column = pre_tokens.to_arrow()
        plain_idx = np.flatnonzero(
            pc.match_substring_regex(column.view(pa.string()), _PLAIN_WORD_PATTERN)
        )
        in_valid_run, word_ids = self._encode_in_runs(Texts.of(column.take(plain_idx)))
        needs_fallback = np.ones(len(column), bool)
        needs_fallback[plain_idx[in_valid_run]] = False
        fallback_ids, fallback_offsets = super().encode_ragged(
            Texts.of(column.filter(needs_fallback))
        )

        sizes = np.empty(len(column), np.int64)
        sizes[~needs_fallback] = np.diff(
            np.flatnonzero(self._ends_word[word_ids]), prepend=-1
        )
        sizes[needs_fallback] = np.diff(fallback_offsets)
        ids = np.empty(sizes.sum(), np.int32)
        fallback_mask = needs_fallback.repeat(sizes)
        ids[~fallback_mask], ids[fallback_mask] = word_ids, fallback_ids
        return ids, sizes_to_offsets(sizes)

    def _encode_in_runs(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return a word mask and token ids for runs with exactly one end-of-word token per word."""
        run_offsets = np.append(np.arange(0, len(words), _WORDS_PER_RUN), len(words))
        ids, id_offsets = super().encode_ragged(
            Texts(words.data, words.bounds[run_offsets])
        )
        is_valid = row_sums(self._ends_word[ids], id_offsets) == np.diff(run_offsets)
        return (
            is_valid.repeat(np.diff(run_offsets)),
            ids[is_valid.repeat(np.diff(id_offsets))],
        )

    def _word_ends(self) -> np.ndarray:
        """Return a mask of end-of-word ids, all false unless every word is sure to end in one."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        is_word_end = np.zeros(self.size, bool)
        if (
            suffix
            and self.separable.any()
            and all(b + suffix in vocab for b in ByteLevel.alphabet())
        ):
            is_word_end[[i for piece, i in vocab.items() if piece.endswith(suffix)]] = (
                True
            )
            is_word_end[list(self._tokenizer.get_added_tokens_decoder())] = True
        return is_word_end


class TokenCache:
    """A fixed-size cache of the token ids of recently seen pre-tokens, keyed by 64-bit hash."""

    _ENTRY = np.dtype([("hash", "u8"), ("start", "i4"), ("size", "i4")])

    def __init__(
        self, vocabulary: Vocabulary, slot_bits: int = 21, pool_ids: int = 1 << 23
    ):
        self.vocabulary = vocabulary
        self._shift = 64 - slot_bits
        self._pool_ids = pool_ids
        self._entries = np.zeros(1 << slot_bits, self._ENTRY)
        self._pool = np.zeros(pool_ids, np.int32)
        self._used = 0

    def sizes(
        self, words: Words, positions: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the token counts of the pre-tokens at ``positions``, given their hashes."""
        return self._look_up(words, positions, hashes)["size"]

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as a ragged array."""
        words = self.vocabulary.pre_tokens(texts)
        entries = self._look_up(words, np.arange(len(words)), words.hashes())
        ids = self._pool[concat_ranges(entries["start"], entries["size"])]
        return ids, sizes_to_offsets(entries["size"])[words.bounds]

    def _look_up(
        self, words: Words, positions: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        if self._used >= self._pool_ids:
            self._entries[:], self._pool, self._used = (
                0,
                self._pool[: self._pool_ids].copy(),
                0,
            )
        entries = self._entries.take((hashes >> self._shift).view(np.int64))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse_idx = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        ids, offsets = self.vocabulary.encode_ragged(
            words.spelled(positions[misses[first_idx]])
        )

        new_entries = np.zeros(len(new_hashes), self._ENTRY)
        offsets = self._used + offsets
        new_entries["hash"], new_entries["start"], new_entries["size"] = (
            new_hashes,
            offsets[:-1],
            np.diff(offsets),
        )
        if offsets[-1] > len(self._pool):
            self._pool = np.pad(self._pool, (0, offsets[-1] - len(self._pool)))
        self._pool[self._used : offsets[-1]] = ids
        self._used = offsets[-1]
        self._entries[new_hashes >> self._shift] = new_entries
        entries[misses] = new_entries.take(inverse_idx)
        return entries


# Per-process cache of objects built from tokenizer files. Python workers reuse it across tasks.
_build_cache: dict[tuple[bytes, Callable], Any] = {}


@dataclass(frozen=True)
class BroadcastVocabulary:
    """A tokenizer file broadcast to the executors, so they do not need a copy on local disk."""

    kind: type[Vocabulary]
    digest: bytes
    content: Broadcast

    def open(self) -> Vocabulary:
        """Return the vocabulary, loading it once per process."""
        if (self.digest, self.kind) not in _build_cache:
            _build_cache[self.digest, self.kind] = self.kind(self.content.value)
        return _build_cache[self.digest, self.kind]

    def build(self, builder: Callable[[Vocabulary], Built]) -> Built:
        """Apply ``builder`` to the vocabulary, caching the result per process."""
        if (self.digest, builder) not in _build_cache:
            _build_cache[self.digest, builder] = builder(self.open())
        return _build_cache[self.digest, builder]


def broadcast_vocabulary(
    spark: SparkSession, tokenizer_path: str
) -> BroadcastVocabulary:
    """Broadcast a ``.model`` or ``.json`` file. Relative paths use ``$TOKENIZER_DIR``, if set."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_path)
    classes = {".model": SentencePieceVocabulary, ".json": JsonVocabulary}
    if path.suffix not in classes:
        raise ValueError(
            f"a tokenizer file must end in .model or .json: {tokenizer_path}"
        )
    content = path.read_bytes()
    digest = hashlib.sha256(content).digest()
    return BroadcastVocabulary(
        classes[path.suffix], digest, spark.sparkContext.broadcast(content)
    )
