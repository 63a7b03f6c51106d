"""Exact nearest neighbours by Jaccard similarity, without comparing all pairs.

Candidates come from prefix filtering (Bayardo, Ma and Srikant, "Scaling up all pairs similarity
search", 2007). With tokens sorted by ascending frequency, two sufficiently similar sets have their
first common token within a short prefix. That token is their signature, and their overlap is the
intersection of their tails (the suffixes starting at that token). Any later signature can only
undercount the overlap, so the maximum over all signatures is exact.

Sets that share a signature are compared within a task, which emits only the top matches per set.
Shuffle volume therefore scales with the number of sets rather than the number of pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import fingerprint
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import top_k
from tillhouse.operators.reshape import union_all
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize

# On dense data, most sets find enough neighbours at these thresholds with far fewer candidates.
_HIGHER_THRESHOLDS = (0.8, 0.7, 0.6)

_TILE_ROWS = 65_536
_BLOCK_ROWS = 128
_QUERY_BATCH_ROWS = 256
_CANDIDATE_BATCH_ROWS = 1024

_EPSILON = 1e-9


def find_most_similar_sets(
    sets: DataFrame,
    count: int,
    threshold: float,
    crowded_above: int = 2 * _TILE_ROWS,
    candidates_per_set: int = 200_000,
) -> DataFrame:
    """Return each set's top ``count`` neighbours in its block with similarity >= ``threshold``.

    ``sets`` has a unique ``id``, a ``block`` and an array of distinct ``tokens``. The result has
    ``id``, ``rank``, ``other_id`` and ``similarity``; ties go to the smaller id.

    The last two arguments only affect performance. Signatures shared by more than ``crowded_above``
    sets are treated as hot keys and searched by distinct tails. While the average candidate count
    exceeds ``candidates_per_set``, sets are first resolved at higher thresholds.
    """
    sorted_sets = materialize(_with_shared_tokens(sets)).withColumn("open", F.lit(True))
    candidate_budget = candidates_per_set * sorted_sets.count()
    search = _SimilaritySearch(sorted_sets, threshold, crowded_above)

    results = []
    for pass_threshold in _HIGHER_THRESHOLDS:
        if pass_threshold <= threshold or search.candidates() <= candidate_budget:
            break
        matches = materialize(
            _SimilaritySearch(sorted_sets, pass_threshold, crowded_above).best(count)
        )
        resolved_ids = matches.filter(F.col("rank") == count).select("id", "rank")
        results.append(matches.join(resolved_ids, "id", "left_semi"))
        is_unresolved = F.col("open") & F.col("rank").isNull()
        flagged = sorted_sets.join(resolved_ids, "id", "left").withColumn(
            "open", is_unresolved
        )
        sorted_sets = materialize(flagged.drop("rank"))
        search = _SimilaritySearch(sorted_sets, threshold, crowded_above)
    return union_all([*results, search.best(count)]).select(
        "id", "rank", "other_id", "similarity"
    )


def _with_shared_tokens(sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and the ``tokens`` it shares with other sets, rarest first."""
    exploded = sets.select(
        "id", "block", F.size("tokens").alias("size"), F.explode("tokens")
    )
    tokens = exploded.withColumn("token", F.xxhash64("block", "col"))
    shared_tokens = tokens.groupBy("token").count().filter(F.col("count") > 1)
    sort_key = F.when(F.col("count").isNotNull(), F.struct("count", "token"))
    by_set = skew_join(tokens, shared_tokens, ["token"], "left").groupBy("id", "size")
    return by_set.agg(F.sort_array(F.collect_list(sort_key))["token"].alias("tokens"))


class _SimilaritySearch:
    """Nearest-neighbour search for the unresolved (``open``) sets at a single threshold.

    A set has an entry for each signature on which it could match a set no larger than itself. The
    entry is ``indexed`` if it could also match a larger one.
    """

    def __init__(self, sorted_sets: DataFrame, threshold: float, crowded_above: int):
        self._ordered = sorted_sets
        self._threshold = threshold
        self._is_crowded = F.col("sets") > crowded_above

        signature_counts = (
            self._entries()
            .groupBy("signature")
            .agg(
                F.count("*").alias("sets"),
                F.count_if("open").alias("open_sets"),
                F.count_if("indexed").alias("indexed_sets"),
            )
        )
        self._signatures = materialize(
            signature_counts.filter("sets > 1 AND open_sets > 0 AND indexed_sets > 0")
        )

    def candidates(self) -> float:
        """Estimate the number of entry pairs that share a signature."""
        pair_count = F.col("open_sets").cast("double") * F.col("indexed_sets")
        return self._signatures.agg(F.sum(pair_count)).first()[0] or 0

    def best(self, count: int) -> DataFrame:
        """Return each unresolved set's top ``count`` neighbours at or above the threshold."""
        hot_keys = materialize(
            self._signatures.filter(self._is_crowded).select("signature")
        )
        regular_entries = skew_join(
            self._entries(), hot_keys, ["signature"], "left_anti"
        )
        # Request one extra match to allow for the self-match.
        matches = _best_matches(
            regular_entries, F.col("signature"), count + 1, self._threshold
        )
        if not hot_keys.isEmpty():
            hot_entries = skew_join(
                self._entries(), hot_keys, ["signature"], "left_semi"
            )
            matches = matches.unionByName(self._best_by_tails(hot_entries, count + 1))
        neighbours = matches.filter(F.col("id") != F.col("other_id")).repartition("id")
        scores = neighbours.groupBy("id", "other_id").agg(
            F.max("similarity").alias("similarity")
        )
        return top_k(scores, ["id"], [F.desc("similarity"), "other_id"], count)

    def _best_by_tails(self, entries: DataFrame, count: int) -> DataFrame:
        """Find top matches, comparing only the ``count`` smallest ids among duplicate entries.

        This keeps the cost linear in the number of near-duplicates. Each signature's remaining
        entries are hashed into tiles, and every pair of tiles is compared.
        """
        dedup_key = fingerprint(*map(F.col, ("signature", "size", "tail")))
        keyed_entries = materialize(entries.withColumn("kind", dedup_key))
        representatives = materialize(top_k(keyed_entries, ["kind"], ["id"], count))
        tile_counts = representatives.groupBy("signature").agg(
            F.ceil(F.count("*") / _TILE_ROWS).alias("tiles")
        )
        tile = F.pmod(F.xxhash64("id"), "tiles")
        other_tile = F.col("other_tile")
        tiled = (
            skew_join(representatives, tile_counts, ["signature"])
            .withColumn(
                "other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
            )
            .filter((tile != other_tile) | (F.col("tiles") == 1))
        )
        bucket = F.xxhash64(
            "signature", F.least(tile, other_tile), F.greatest(tile, other_tile)
        )
        bucketed = tiled.withColumn("place", bucket).withColumns(
            {"id": F.struct("id", "kind"), "open": F.col("rank") == 1}
        )
        matches = _best_matches(bucketed, F.col("place"), count, self._threshold)
        matches = matches.select(
            "id.kind", F.col("other_id.id").alias("other_id"), "similarity"
        )
        top_matches = top_k(
            matches.distinct(), ["kind"], [F.desc("similarity"), "other_id"], count
        )
        return skew_join(keyed_entries.filter("open"), top_matches, ["kind"]).select(
            "id", "other_id", "similarity"
        )

    def _entries(self) -> DataFrame:
        """Return one row per set and signature, with the ``tail`` of tokens that starts there."""
        size, tokens = F.col("size"), F.col("tokens")
        # A match can miss at most this many shared tokens, which bounds the prefix length.
        max_misses = F.size(tokens) - _min_token_count(size, self._threshold)
        prefix = F.posexplode(F.slice(tokens, 1, max_misses + 1)).alias(
            "place", "signature"
        )
        exploded = self._ordered.filter(max_misses >= 0).select("*", prefix)
        min_index_overlap = _min_token_count(
            size, 2 * self._threshold / (1 + self._threshold)
        )
        return exploded.select(
            "id",
            "open",
            "size",
            "signature",
            F.slice(tokens, F.col("place") + 1, F.size(tokens)).alias("tail"),
            (F.size(tokens) - F.col("place") >= min_index_overlap).alias("indexed"),
        )


def _best_matches(
    entries: DataFrame, meeting: Column, count: int, threshold: float
) -> DataFrame:
    """Bucket entries by ``meeting`` and return each unresolved ``id``'s top matches per bucket."""
    chunk_size = _BLOCK_ROWS
    query_batch_size = _QUERY_BATCH_ROWS
    candidate_batch_size = _CANDIDATE_BATCH_ROWS
    epsilon = _EPSILON
    overlap_ratio = threshold / (1 + threshold)

    # These functions are nested so that they are pickled by value and executors need only numpy.
    def compute_overlaps(
        chunk: pa.Table, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield matching row pairs and their overlaps by multiplying token incidence matrices."""
        tails = chunk["tail"].combine_chunks()
        is_indexed = chunk["indexed"].to_numpy()
        encoded = tails.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        lengths = tails.value_lengths().to_numpy()
        token_rows = np.arange(len(chunk)).repeat(lengths)
        offsets = np.append(0, lengths.cumsum())
        buckets = chunk["meeting"].to_numpy()
        indexed_rows = np.flatnonzero(is_indexed)
        # A bias column subtracts just under the candidate's part of the required overlap.
        biases = -0.999 * overlap_ratio * sizes
        for batch_start in range(0, len(indexed_rows), candidate_batch_size):
            candidates = indexed_rows[batch_start : batch_start + candidate_batch_size]
            token_idx = np.arange(offsets[candidates[0]], offsets[candidates[-1] + 1])
            token_idx = token_idx[is_indexed[token_rows[token_idx]]]
            vocabulary = np.unique(codes[token_idx])
            columns = np.full(len(encoded.dictionary), len(vocabulary))
            columns[vocabulary] = np.arange(len(vocabulary))
            right = np.zeros((len(vocabulary) + 2, len(candidates)), np.float32)
            right[
                columns[codes[token_idx]],
                np.searchsorted(candidates, token_rows[token_idx]),
            ] = 1
            right[-1] = biases[candidates]
            for start in range(0, len(chunk), query_batch_size):
                end = min(start + query_batch_size, len(chunk))
                token_idx = slice(offsets[start], offsets[end])
                left = np.zeros((end - start, len(right)), np.float32)
                left[token_rows[token_idx] - start, columns[codes[token_idx]]] = left[
                    :, -1
                ] = 1
                products = left @ right
                hits = np.flatnonzero(
                    products >= -biases[start:end, None].astype(np.float32)
                )
                rows = hits // len(candidates) + start
                other_rows = candidates[hits % len(candidates)]
                overlaps = np.rint(products.ravel()[hits] - biases[other_rows])
                is_similar = (
                    overlaps
                    >= (sizes[rows] + sizes[other_rows]) * overlap_ratio - epsilon
                )
                is_match = is_similar & (buckets[rows] == buckets[other_rows])
                yield rows[is_match], other_rows[is_match], overlaps[is_match]
                is_match &= ~is_indexed[rows]
                yield other_rows[is_match], rows[is_match], overlaps[is_match]

    def rank_matches(chunk: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the row pairs and similarities of each row's top matches, sorted by row."""
        sizes = chunk["size"].to_numpy()
        cutoff_scores = np.zeros(len(chunk))
        cutoff_rows = np.zeros(len(chunk), int)

        def merge_top_k(buffer: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
            rows, other_rows, scores = map(np.concatenate, zip(*buffer))
            order = np.lexsort((other_rows, -scores, rows))
            ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            kth_idx = order[ranks == count - 1]
            top_idx = order[ranks < count]
            cutoff_scores[rows[kth_idx]], cutoff_rows[rows[kth_idx]] = (
                scores[kth_idx],
                other_rows[kth_idx],
            )
            return rows[top_idx], other_rows[top_idx], scores[top_idx]

        buffer, num_pending = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))], 0
        for rows, other_rows, overlaps in compute_overlaps(chunk, sizes):
            scores = overlaps / (sizes[rows] + sizes[other_rows] - overlaps)
            cutoff = cutoff_scores[rows]
            keep_idx = np.flatnonzero(
                (scores > cutoff)
                | (scores == cutoff) & (other_rows < cutoff_rows[rows])
            )
            buffer.append((rows[keep_idx], other_rows[keep_idx], scores[keep_idx]))
            num_pending += len(keep_idx)
            if num_pending > 2 * count * len(chunk):
                buffer, num_pending = [merge_top_k(buffer)], 0
        return merge_top_k(buffer)

    def match_chunk(chunk: pa.Table) -> list[pa.RecordBatch]:
        """Rank up to ``count`` rows per duplicate group, reusing the first's matches for all."""
        tails = chunk["tail"].combine_chunks()
        lengths = tails.value_lengths().to_numpy()
        # Tokens are hashes, so their sum is a hash of the tail.
        dedup_keys = np.add.reduceat(
            tails.flatten().to_numpy(), lengths.cumsum() - lengths
        )
        dedup_keys += chunk["size"].to_numpy() + chunk["meeting"].to_numpy()
        order = np.argsort(dedup_keys, kind="stable")
        group_starts = np.searchsorted(dedup_keys[order], dedup_keys[order])
        representatives = np.sort(order[np.arange(len(chunk)) - group_starts < count])
        rows, other_rows, scores = rank_matches(chunk.take(representatives))

        is_unresolved = chunk["open"].to_numpy()[order]
        canonical_rows = order[group_starts[is_unresolved]]
        starts = np.searchsorted(representatives[rows], canonical_rows)
        counts = (
            np.searchsorted(representatives[rows], canonical_rows, "right") - starts
        )
        match_idx = (starts - counts.cumsum() + counts).repeat(counts) + np.arange(
            counts.sum()
        )
        top_matches = {
            "id": chunk["id"].take(order[is_unresolved].repeat(counts)),
            "other_id": chunk["id"].take(representatives[other_rows[match_idx]]),
            "similarity": scores[match_idx],
        }
        return pa.table(top_matches).to_batches()

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Process a partition in chunks of one large bucket or several small ones."""
        remainder = None
        for batch in batches:
            table = pa.Table.from_batches(
                [*(remainder.to_batches() if remainder else []), batch]
            )
            buckets = table["meeting"].to_numpy()
            start = 0
            previous_end = 0
            for end in (np.flatnonzero(buckets[1:] != buckets[:-1]) + 1).tolist():
                if end - start > chunk_size and previous_end > start:
                    yield from match_chunk(table[start:previous_end])
                    start = previous_end
                previous_end = end
            if previous_end > start:
                yield from match_chunk(table[start:previous_end])
            remainder = table[previous_end:]
        if remainder:
            yield from match_chunk(remainder)

    id_type = dict(entries.dtypes)["id"]
    # Sort by id so that ties can be broken by row index.
    return (
        entries.select(
            meeting.alias("meeting"), "id", "open", "size", "tail", "indexed"
        )
        .repartition(shuffle_partitions(entries.sparkSession), "meeting")
        .sortWithinPartitions("meeting", "id")
        .mapInArrow(
            match_partition, f"id {id_type}, other_id {id_type}, similarity double"
        )
    )


def _min_token_count(token_count: Column, share: float) -> Column:
    """Return ``token_count * share`` rounded up, allowing for floating-point error."""
    return F.ceil(token_count * share - _EPSILON).cast("int")
