"""Lattice of all SentencePiece segmentations of a batch of texts, with their probabilities."""

from itertools import count, pairwise

import numpy as np
import pandas as pd

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    sizes_to_offsets,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from tillhouse.llm.texts import Texts, Words
from tillhouse.llm.vocabularies import SentencePieceVocabulary

# Terminal node shared by all pre-tokens.
END_NODE = 0

# Sampling uses uniform integers below this bound so that results do not depend on batching.
DRAW_RANGE = 1 << 32

_ZIPF_OFFSET = 10


class PieceTrie:
    """Byte-level trie of vocabulary pieces, with their ``sizes`` and ``log_probs``.

    Unigram models provide log-probabilities directly. BPE models have only merge ranks, which
    follow frequency, so their probabilities are estimated with Zipf's law.
    """

    def __init__(self, vocabulary: SentencePieceVocabulary):
        piece_to_id = {
            vocabulary.spellings[piece_id]: piece_id for piece_id in vocabulary.ordinary
        }
        prefixes = sorted(
            {piece[:size] for piece in piece_to_id for size in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        transitions = [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        transitions = np.array(transitions, np.uint64) * GOLDEN_RATIO_64
        self._moves = HashIndex(np.sort(transitions))
        self._targets = np.argsort(transitions) + 1
        self._pieces = np.array([piece_to_id.get(prefix, -1) for prefix in prefixes])
        self._byte_ids = np.array(vocabulary.byte_ids)
        self.sizes = np.array(list(map(len, vocabulary.spellings)))

        scores = np.array(
            [vocabulary.model.get_score(piece_id) for piece_id in vocabulary.ordinary]
        )
        if (scores == np.round(scores)).all():
            weights = 1 / (
                np.argsort(np.argsort(-scores, kind="stable")) + _ZIPF_OFFSET
            )
            scores = np.log(weights / weights.sum())
        self.log_probs = np.full(vocabulary.size, scores.min())
        self.log_probs[vocabulary.ordinary] = scores

    def matches(
        self, data: np.ndarray, positions: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``positions`` and the pieces that start there, longest piece first.

        A piece cannot exceed its position's entry in ``max_lengths``. Bytes of a character that
        has no piece of its own match their byte fallback ids.
        """
        sources, pieces = [], []
        active = np.arange(len(positions))
        states = np.zeros(len(positions), np.int64)
        for depth in count():
            transitions = (states << 8 | data[positions[active] + depth]).view(
                np.uint64
            )
            transitions = self._moves.find(transitions * GOLDEN_RATIO_64)
            matched = np.flatnonzero(transitions >= 0)
            active = active[matched]
            states = self._targets[transitions[matched]]
            terminal = np.flatnonzero(self._pieces[states] >= 0)
            sources.insert(0, active[terminal])
            pieces.insert(0, self._pieces[states[terminal]])
            unfinished = np.flatnonzero(max_lengths[active] > depth + 1)
            active = active[unfinished]
            states = states[unfinished]
            if not len(active):
                break

        sources = np.concatenate(sources)
        pieces = np.concatenate(pieces)
        character_sizes = (
            np.searchsorted([0xC0, 0xE0, 0xF0], data[positions], "right") + 1
        )
        needs_fallback = np.ones(len(positions), bool)
        needs_fallback[sources[self.sizes[pieces] == character_sizes[sources]]] = False
        sources = np.append(sources, np.flatnonzero(needs_fallback))
        pieces = np.append(pieces, self._byte_ids[data[positions[needs_fallback]]])
        order = np.argsort(sources, kind="stable")
        return sources[order], pieces[order]


class Lattice:
    """A DAG in which each path from a pre-token's node to ``END_NODE`` is a segmentation.

    Each node represents a suffix, so pre-tokens with common suffixes share nodes. A segmentation's
    probability is proportional to the product of its piece probabilities raised to ``alpha``.
    ``arc_bounds`` holds the offsets of each node's outgoing arcs. Each arc has a ``source``,
    ``piece``, ``size`` and ``target``, plus the log-probabilities of taking it (``log_prob``) and
    not taking it (``log_rest``) from its source node.
    """

    def __init__(self, trie: PieceTrie, words: Words, alpha: float):
        distinct_words, word_ids = words.distinct()
        word_texts = Texts.of(distinct_words)
        node_by_position, positions, suffix_lengths = _index_suffixes(word_texts)
        self._words = words
        self._first_nodes = node_by_position[word_texts.bounds[:-1]][word_ids]

        suffix_indices, self.piece = trie.matches(
            word_texts.data, positions, suffix_lengths
        )
        self.source, self.size = suffix_indices + 1, trie.sizes[self.piece]
        self.target = np.where(
            self.size < suffix_lengths[suffix_indices],
            node_by_position[positions[suffix_indices] + self.size],
            END_NODE,
        )
        self.arc_bounds = sizes_to_offsets(
            np.bincount(self.source, minlength=len(positions) + 1)
        )

        # Nodes are sorted by suffix length, so each length group depends only on earlier groups.
        log_weights = alpha * trie.log_probs[self.piece]
        log_totals = np.zeros(len(positions) + 1)
        for start, end in pairwise((find_run_offsets(suffix_lengths) + 1).tolist()):
            arcs = slice(self.arc_bounds[start], self.arc_bounds[end])
            log_weights[arcs] += log_totals[self.target[arcs]]
            arc_offsets = self.arc_bounds[start:end] - arcs.start
            log_totals[start:end] = np.logaddexp.reduceat(
                log_weights[arcs], arc_offsets
            )
        self.log_prob = log_weights - log_totals[self.source]
        with np.errstate(divide="ignore"):
            self.log_rest = np.log(-np.expm1(self.log_prob))

        cumulative_weights = sizes_to_offsets(
            (np.exp(self.log_prob) * DRAW_RANGE).astype(np.int64)
        )
        thresholds = np.minimum(
            cumulative_weights[1:] - cumulative_weights[self.arc_bounds[self.source]],
            DRAW_RANGE - 1,
        )
        thresholds[self.arc_bounds[2:] - 1] = DRAW_RANGE - 1
        self._limits = thresholds.astype(np.uint32)

    def complete(
        self, positions: np.ndarray, nodes: np.ndarray, draws: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample the rest of each text's path, starting from the given byte position and node.

        ``draws`` holds one uniform random integer per byte. Sampling is vectorized across all
        pre-tokens. Returns the sampled arcs and their per-text offsets.
        """
        next_words = np.searchsorted(self._words.starts, positions)
        remaining_words = concat_ranges(next_words, self._words.bounds[1:] - next_words)
        positions = np.append(
            positions[nodes != END_NODE], self._words.starts[remaining_words]
        )
        nodes = np.append(nodes[nodes != END_NODE], self._first_nodes[remaining_words])
        sampled_arcs = np.full(len(draws), -1, np.int32)
        while len(nodes):
            arcs = self.arc_bounds[nodes]
            current_draws = draws[positions]
            pending = np.flatnonzero(current_draws > self._limits[arcs])
            while len(pending):
                arcs[pending] += 1
                pending = pending[
                    np.flatnonzero(current_draws[pending] > self._limits[arcs[pending]])
                ]
            sampled_arcs[positions] = arcs
            nodes = self.target[arcs]
            unfinished = np.flatnonzero(nodes != END_NODE)
            positions = positions[unfinished] + self.size[arcs[unfinished]]
            nodes = nodes[unfinished]
        positions = np.flatnonzero(sampled_arcs >= 0)
        return sampled_arcs[positions].astype(np.int64), np.searchsorted(
            positions, self._words.texts.bounds
        )


def _index_suffixes(words: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign node ids to the distinct word suffixes, starting at 1 with the shortest.

    Returns the node id of the suffix at each byte, plus one position and the length of each suffix.
    """
    ends = words.bounds[1:][offsets_to_row_indices(words.bounds)]
    suffix_lengths = ends - np.arange(len(ends))
    prefix_sums = np.append(
        np.uint64(0),
        np.cumsum(mix64((suffix_lengths << 8 | words.data).view(np.uint64))),
    )
    suffix_ids, distinct_hashes = pd.factorize(prefix_sums[ends] - prefix_sums[:-1])
    positions = np.zeros(len(distinct_hashes), np.int64)
    positions[suffix_ids] = np.arange(len(suffix_ids))
    order = np.argsort(suffix_lengths[positions])
    node_ids = np.zeros(len(order), np.int64)
    node_ids[order] = np.arange(1, len(order) + 1)
    return (
        np.append(node_ids[suffix_ids], END_NODE),
        positions[order],
        suffix_lengths[positions[order]],
    )
