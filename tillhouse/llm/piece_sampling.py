"""Sample distinct SentencePiece encodings for subword regularisation, and decode piece ids.

Adding Gumbel noise to the log-probability of every segmentation and keeping the top k samples k of
them without replacement (Kool, van Hoof and Welling, 2019). A* search finds the top k without
enumerating the rest, because the maximum perturbed score in a set of paths can be sampled directly
from the set's total probability (Maddison, Tarlow and Minka, 2014).
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.piece_lattice import DRAW_RANGE, END_NODE, Lattice, PieceTrie
from tillhouse.llm.tasks import (
    Columns,
    to_list_array,
    add_package_to_worker_path,
    map_batches,
    iter_text_batches,
    schema_with_id,
)
from tillhouse.llm.texts import Texts
from tillhouse.llm.vocabularies import (
    SentencePieceVocabulary,
    BroadcastVocabulary,
    broadcast_vocabulary,
)

_SAMPLE_SCHEMA = (
    "sample int, ids array<int>, log_prob double, perturbed double, log_inclusion double,"
    " lossless boolean"
)


def sample_segmentations(
    documents: DataFrame,
    model: str,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample up to ``samples`` distinct encodings of each full text, without a shuffle.

    Returns one row per encoding, with the document id, the 1-based ``sample`` number, the piece
    ``ids``, their ``log_prob`` normalised over all encodings of the text, and the ``perturbed``
    score used for ranking. ``log_inclusion`` is the encoding's log inclusion probability; inverse
    probability weighting makes sums over the samples unbiased. ``lossless`` is true if the ids
    decode to exactly the input text. It is false only when the model itself alters the text, for
    example by treating U+2581 as a space. A lower ``alpha`` gives more diverse segmentations.

    Sampling is deterministic given the id, text and ``seed``, so duplicate rows get the same
    samples. A text with fewer than ``samples`` encodings returns all of them, and a null or empty
    text has a single empty encoding. Null ids, texts of any length and empty input are supported.
    Other columns are ignored.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    vocabulary = _broadcast_model(documents.sparkSession, model)
    texts = documents.select(
        F.col(id_column).alias("id"),
        F.xxhash64(id_column, F.lit(seed)).alias("seed"),
        F.col(text_column).alias("text"),
    )
    sample_fn = partial(_sample_batches, vocabulary, samples, alpha)
    return map_batches(
        texts, sample_fn, schema_with_id(texts, _SAMPLE_SCHEMA)
    ).withColumnRenamed("id", id_column)


def decode_pieces(
    rows: DataFrame, model: str, ids_column: str = "ids", text_column: str = "text"
) -> DataFrame:
    """Add or replace ``text_column`` with the text decoded from the piece ids.

    A null array decodes to null. Control ids produce no text, a null or out-of-range id decodes to
    the unknown piece, and invalid UTF-8 bytes become the replacement character.
    """
    vocabulary = _broadcast_model(rows.sparkSession, model)
    add_package_to_worker_path(rows.sparkSession)

    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = vocabulary.build(_Decoder).decode(
            id_lists.flatten().fill_null(-1).to_numpy(), offsets
        )
        return pc.if_else(id_lists.is_valid(), texts.to_arrow(), None)

    decoded = F.arrow_udf(decode, "binary")(ids_column)
    return rows.withColumn(text_column, F.make_valid_utf8(decoded.cast("string")))


class _Decoder:
    def __init__(self, vocabulary: SentencePieceVocabulary):
        self._size = vocabulary.size
        self._unknown = vocabulary.model.unk_id()
        self._silent = np.array([not piece for piece in vocabulary.spellings])
        # Decode the first piece of a text without the dummy prefix space that the model adds.
        initial_pieces = list(vocabulary.spellings)
        if vocabulary.model.normalize("a") != "a":
            for piece_id in vocabulary.ordinary:
                initial_pieces[piece_id] = initial_pieces[piece_id].removeprefix(b" ")
        self._spellings = pa.array(
            vocabulary.spellings + initial_pieces, pa.large_binary()
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Texts:
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown).astype(
            np.int64
        )
        nonempty_indices = np.append(np.flatnonzero(~self._silent[ids]), len(ids))
        first_indices = nonempty_indices[
            np.searchsorted(nonempty_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += self._size
        pieces = Texts.of(self._spellings.take(ids))
        return Texts(pieces.data, pieces.bounds[offsets])


@dataclass(order=True)
class _Branch:
    """The set of paths with prefix ``arcs`` whose next arc is not in ``barred``.

    ``cost`` is their negated maximum perturbed score. ``log_prob`` is the prefix's log-probability.
    """

    cost: float
    arcs: np.ndarray = field(compare=False)
    log_prob: float = field(compare=False)
    barred: tuple[int, ...] = field(default=(), compare=False)


class _AStarSearch:
    """A* over one text's paths. The heuristic is exact, so each expanded branch yields a sample."""

    def __init__(self, lattice: Lattice, seed: int, samples: int):
        self._lattice, self._samples = lattice, samples
        self.random = np.random.default_rng(seed)
        self.agenda = [_Branch(-self.random.gumbel(), np.zeros(0, np.int64), 0.0)]
        self.found: list[_Branch] = []

    def open_best(self) -> tuple[int, int]:
        """Expand the best branch and return the byte offset and node to resume sampling from."""
        lattice = self._lattice
        branch = heapq.heappop(self.agenda)
        self.found.append(branch)
        if not branch.barred:
            return 0, END_NODE
        node = lattice.source[branch.barred[0]]
        arcs = [
            i
            for i in range(*lattice.arc_bounds[node : node + 2])
            if i not in branch.barred
        ]
        arc = arcs.pop(
            np.argmax(lattice.log_prob[arcs] + self.random.gumbel(size=len(arcs)))
        )
        if arcs:
            remaining_log_prob = branch.log_prob + np.logaddexp.reduce(
                lattice.log_prob[arcs]
            )
            excluded = (*branch.barred, arc)
            self._put_off(
                remaining_log_prob + self.random.gumbel(),
                branch.arcs,
                branch.log_prob,
                excluded,
            )
        branch.arcs = np.append(branch.arcs, arc)
        branch.log_prob += lattice.log_prob[arc]
        return lattice.size[branch.arcs].sum(), lattice.target[arc]

    def finish(self, suffix: np.ndarray) -> None:
        """Complete the current path with ``suffix`` and enqueue the branches diverging from it."""
        path = self.found[-1]
        arc_log_probs = self._lattice.log_prob[suffix]
        prefix_log_probs = path.log_prob + arc_log_probs.cumsum() - arc_log_probs
        noise = -np.log(self.random.standard_exponential(len(suffix)))
        scores = prefix_log_probs + self._lattice.log_rest[suffix] + noise
        prefix_length = len(path.arcs)
        path.arcs, path.log_prob = (
            np.append(path.arcs, suffix),
            path.log_prob + arc_log_probs.sum(),
        )
        # At most one branch per remaining sample is needed, plus one for the inclusion threshold.
        for _ in range(min(self._samples - len(self.found) + 1, len(suffix))):
            best = scores.argmax()
            self._put_off(
                scores[best],
                path.arcs[: prefix_length + best],
                prefix_log_probs[best],
                (suffix[best],),
            )
            scores[best] = -np.inf

    def log_inclusion(self, path: _Branch) -> float:
        """Return the log-probability that a path's perturbed score exceeds all unsampled scores."""
        margin = path.log_prob + self.agenda[0].cost if self.agenda else math.inf
        return (
            margin
            if margin < -40
            else math.log(-math.expm1(-math.exp(min(margin, 40))))
        )

    def _put_off(
        self, score: float, arcs: np.ndarray, log_prob: float, excluded: tuple
    ) -> None:
        """Enqueue a branch, conditioning its score to be below the current path's."""
        if score > -np.inf:
            cost = np.logaddexp(self.found[-1].cost, -score)
            heapq.heappush(self.agenda, _Branch(cost, arcs, log_prob, excluded))


def _sample_batches(
    vocabulary: BroadcastVocabulary,
    samples: int,
    alpha: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch, texts in iter_text_batches(batches):
        words = vocabulary.open().pre_tokens(texts)
        lattice = Lattice(vocabulary.build(PieceTrie), words, alpha)
        seeds = batch["seed"].to_numpy().view(np.uint64).tolist()
        searches = [_AStarSearch(lattice, seed, samples) for seed in seeds]
        for _ in range(samples):
            _find_next_paths(lattice, searches, words.texts.bounds)

        results = [(search, path) for search in searches for path in search.found]
        row_indices = np.repeat(
            np.arange(len(texts)), [len(search.found) for search in searches]
        )
        ids = lattice.piece.astype(np.int32)[
            np.concatenate([path.arcs for _, path in results])
        ]
        offsets = sizes_to_offsets([len(path.arcs) for _, path in results])
        decoded = vocabulary.build(_Decoder).decode(ids, offsets)
        yield {
            "id": batch["id"].take(row_indices),
            "sample": np.arange(len(row_indices))
            - np.searchsorted(row_indices, row_indices)
            + 1,
            "ids": to_list_array(ids, offsets),
            "log_prob": [path.log_prob for _, path in results],
            "perturbed": [-path.cost for _, path in results],
            "log_inclusion": [search.log_inclusion(path) for search, path in results],
            "lossless": pc.equal(
                decoded.to_arrow(), texts.to_arrow().take(row_indices)
            ),
        }


def _find_next_paths(
    lattice: Lattice, searches: list[_AStarSearch], offsets: np.ndarray
) -> None:
    """Sample the next path of every text that has paths remaining, in one pass over the lattice."""
    positions = offsets[1:].copy()
    nodes = np.full(len(searches), END_NODE)
    draws = np.zeros(offsets[-1], np.uint32)
    active_searches = [
        (i, search) for i, search in enumerate(searches) if search.agenda
    ]
    for i, search in active_searches:
        start, end = offsets[i], offsets[i + 1]
        resume_offset, nodes[i] = search.open_best()
        positions[i] = start + resume_offset
        draws[start:end] = search.random.integers(
            DRAW_RANGE, size=end - start, dtype=np.uint32
        )
    arcs, suffix_offsets = lattice.complete(positions, nodes, draws)
    for i, search in active_searches:
        search.finish(arcs[suffix_offsets[i] : suffix_offsets[i + 1]])


def _broadcast_model(spark: SparkSession, model: str) -> BroadcastVocabulary:
    vocabulary = broadcast_vocabulary(spark, model)
    if vocabulary.kind is not SentencePieceVocabulary:
        raise ValueError(f"not a SentencePiece model: {model}")
    return vocabulary
