"""An adaptive, context-mixing range coder for blocks of token ids.

A block is split into lanes of consecutive ids. Each lane has its own arithmetic coder, and all
lanes advance in lockstep and update a shared model. The model is reset for every block, so blocks
can be decoded independently and in any order. Only integer arithmetic is used.

Block layout (all integers are unsigned and little-endian):

    4 bytes   magic number ``TCM1``
    4 bytes   vocabulary size
    4 bytes   number of ids
    4 bytes   CRC-32 of the ids, as 32-bit integers
    2 bytes   per lane: number of 32-bit digits in the lane
    4 bytes   per digit, in lane order
    4 bytes   CRC-32 of all preceding bytes
"""

import math
import struct
import zlib

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets

_MAGIC = b"TCM1"
_HEADER = struct.Struct("<4sIII")
_IDS_PER_LANE = 512

# Order-0 frequencies sum to 2**20 and the three mixing weights sum to 2**8.
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_CONTEXT_BITS = 18
_RADIX = 1 << 32

MAX_VOCABULARY_SIZE = 1 << (_FREQUENCY_BITS - 1)


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum validation."""


def encode_block(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Compress a non-empty array of token ids, all less than ``vocabulary_size``."""
    if not 0 <= ids.min() <= ids.max() < vocabulary_size <= MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"ids must lie in a vocabulary of at most {MAX_VOCABULARY_SIZE}"
        )
    num_lanes, num_steps = _get_lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    model = _ContextMixer(vocabulary_size, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    high_digits = np.zeros((num_steps + 1, num_lanes), np.uint32)
    carries, emitted = np.zeros((2, num_steps + 1, num_lanes), bool)

    for step in range(num_steps):
        start, size = model.advance(ids_by_step[step].astype(np.int64))
        scale = width >> _TOTAL_BITS
        increment = scale * start
        low += increment
        width = scale * size
        needs_renorm = width < _RADIX
        carries[step] |= low < increment
        high_digits[step], emitted[step], carries[step + 1] = (
            low >> 32,
            needs_renorm,
            carries[step] & ~needs_renorm,
        )
        shift = needs_renorm * np.uint64(32)
        low <<= shift
        width <<= shift

    # Flush the coder. Rounding up to a whole digit stays within the final interval.
    low += _RADIX - 1
    carries[num_steps] |= low < _RADIX - 1
    high_digits[num_steps], emitted[num_steps] = low >> 32, True
    digits = high_digits.T[emitted.T]
    carry_indices = np.flatnonzero(carries.T[emitted.T])
    while len(carry_indices):
        carry_indices -= 1
        digits[carry_indices] += 1
        carry_indices = carry_indices[digits[carry_indices] == 0]

    header = _HEADER.pack(_MAGIC, vocabulary_size, len(ids), _checksum(ids))
    body = (
        header + emitted.sum(0).astype("<u2").tobytes() + digits.astype("<u4").tobytes()
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raises ``CorruptBlockError`` if the block is corrupt."""
    body = block[:-4]
    if (
        not block.startswith(_MAGIC)
        or zlib.crc32(body).to_bytes(4, "little") != block[-4:]
    ):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, vocabulary_size, num_ids, checksum = _HEADER.unpack_from(body)
    num_lanes, num_steps = _get_lane_shape(num_ids)
    offsets = sizes_to_offsets(np.frombuffer(body, "<u2", num_lanes, _HEADER.size))
    digits = np.frombuffer(body, "<u4", offset=_HEADER.size + 2 * num_lanes)
    digits = np.insert(digits, offsets[1:], 0).astype(np.uint64)

    model = _ContextMixer(vocabulary_size, num_lanes)
    cursors = offsets[:-1] + np.arange(num_lanes) + 1
    code = digits[cursors - 1] << 32 | digits[cursors]
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    ids_by_step = np.zeros((num_steps, num_lanes), np.int32)
    for step in range(num_steps):
        scale = width >> _TOTAL_BITS
        ids_by_step[step] = ids = model.locate((code // scale).view(np.int64))
        start, size = model.advance(ids)
        code -= scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < _RADIX)
        cursors[renorm_lanes] += 1
        code[renorm_lanes] = code[renorm_lanes] << 32 | digits[cursors[renorm_lanes]]
        width[renorm_lanes] <<= 32

    ids = ids_by_step.T.ravel()[:num_ids]
    if _checksum(ids) != checksum:
        raise CorruptBlockError("the block's ids do not match their checksum")
    return ids


class _SuccessorTable:
    """Maps each context to a predicted next id and a confidence counter from 0 to 3."""

    def __init__(self, num_contexts: int):
        self._slots = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._held = contexts, self._slots.take(contexts).astype(
            np.int64
        )
        self.guess, self.confidence = self._held >> 2, self._held & 3

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        """Update the predictions by majority vote.

        A hit increments the confidence. A miss decrements it, or replaces the prediction if the
        confidence is already zero.
        """
        confidence = np.minimum(self.confidence + 2 * hit.view(np.int8) - 1, 3)
        updated_slots = self._held - self.confidence + confidence
        self._slots[self._contexts] = np.where(
            confidence < 0, ids << 2, updated_slots
        ).astype(np.int32)


class _ContextMixer:
    """Predicts each lane's next id with a weighted mixture of three context models.

    Order 0 uses the id frequencies observed so far. Orders 1 and 2 each assign all their
    probability mass to the id predicted from the previous one or two ids. Mixing weights are
    selected by a state made up of both confidences and whether the predictions agree, and adapt to
    each order's hit rate in that state.
    """

    def __init__(self, vocabulary_size: int, num_lanes: int):
        self._counts = np.zeros(vocabulary_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._first = _SuccessorTable(vocabulary_size)
        self._second = _SuccessorTable(1 << _CONTEXT_BITS)
        # Hit counts per state: neither order, order 1 only, order 2 only, and both.
        self._outcomes = np.tile([16, 1, 1, 0], (32, 1))
        self._steps = 0
        self._last = np.zeros(num_lanes, np.int64)
        self._recount()
        self._predict(self._last)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's interval (start, size) in ``2**_TOTAL_BITS``, then update the model."""
        order1, order2 = self._first, self._second
        order1_hit = ids == order1.guess
        order2_hit = ids == order2.guess
        start = self._weight * self._starts.take(ids)
        start += self._first_mass * (ids > order1.guess) + self._second_mass * (
            ids > order2.guess
        )
        size = self._weight * self._frequencies.take(ids)
        size += self._first_mass * order1_hit + self._second_mass * order2_hit

        outcome = (self._situation << 2) + (order1_hit + 2 * order2_hit.view(np.int8))
        self._outcomes += np.bincount(outcome, minlength=128).reshape(32, 4)
        order1.learn(ids, order1_hit)
        order2.learn(ids, order2_hit)
        self._uncounted.append(ids)
        self._steps += 1
        if self._steps.bit_count() == 1:
            self._recount()
        self._predict(ids)
        return start.view(np.uint64), size.view(np.uint64)

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Find the id whose interval contains each target by subtracting both predictions' mass."""
        order1_ids = self._first.guess
        order2_ids = self._second.guess
        order1_start = self._weight * self._starts.take(
            order1_ids
        ) + self._second_mass * (order2_ids < order1_ids)
        order2_start = self._weight * self._starts.take(
            order2_ids
        ) + self._first_mass * (order1_ids <= order2_ids)
        predicted_mass = np.minimum(
            np.maximum(targets - order1_start, 0), self._first_mass
        )
        predicted_mass += np.minimum(
            np.maximum(targets - order2_start, 0), self._second_mass
        )
        return self._owners.take((targets - predicted_mass) // self._weight).astype(
            np.int64
        )

    def _predict(self, ids: np.ndarray) -> None:
        order1, order2 = self._first, self._second
        order1.predict(ids)
        order2.predict((self._last * 0x9E3779B1 + ids) & ((1 << _CONTEXT_BITS) - 1))
        self._last = ids
        predictions_agree = order1.guess == order2.guess
        self._situation = (
            (order1.confidence << 3) + (order2.confidence << 1) + predictions_agree
        )

        hit_scores = 2 * self._outcomes[:, 1:3] + self._outcomes[:, 3:]
        weights = (hit_scores << _WEIGHT_BITS) // (
            2 * self._outcomes.sum(1, keepdims=True)
        )
        self._weight = ((1 << _WEIGHT_BITS) - weights.sum(1)).take(self._situation)
        self._first_mass = (weights[:, 0] << _FREQUENCY_BITS).take(self._situation)
        self._second_mass = (weights[:, 1] << _FREQUENCY_BITS).take(self._situation)

    def _recount(self) -> None:
        """Rescale counts to frequencies of at least 1 that sum to exactly ``2**_FREQUENCY_BITS``."""
        size = len(self._counts)
        total = 1 << _FREQUENCY_BITS
        if self._uncounted:
            self._counts += np.bincount(np.concatenate(self._uncounted), minlength=size)
            self._uncounted = []
        frequencies = (
            self._counts * (total - size) // (self._counts.sum() + _IDS_PER_LANE // 4)
        )
        base_frequency, remainder = divmod(total - frequencies.sum(), size)
        self._frequencies = frequencies + base_frequency + (np.arange(size) < remainder)
        self._starts = sizes_to_offsets(self._frequencies)
        self._owners = np.repeat(
            np.arange(size, dtype=np.min_scalar_type(size)), self._frequencies
        )


def _get_lane_shape(num_ids: int) -> tuple[int, int]:
    return math.ceil(num_ids / _IDS_PER_LANE), min(num_ids, _IDS_PER_LANE)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))
