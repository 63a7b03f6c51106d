"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding.

1. Deduplicate documents with identical n-gram sets into a single node.
2. Shuffle nodes by band hash. Two nodes in the same bucket are a candidate pair.
3. Group nodes that share hot buckets under a primary bucket (``home``), and split each group into
   tiles of bounded size.
4. Compare the nodes of a large group with its centre: the n-grams found in most nodes of one tile.
   Jaccard distance is a metric, so nodes within half the maximum distance of the centre are all
   linked to each other. They form a core, whose pairs are counted without being enumerated.
5. Pair up tiles that share a bucket and are not in the same core. Each tile pair (``meeting``)
   receives only the nodes with a candidate in the other tile, and verifies them on the full sets.

Candidate pairs are never shuffled, and each is resolved exactly once, by a core or a tile pair. A
large cluster of close duplicates costs one comparison per node, and a looser cluster is spread
across many tasks without capping its size.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import null_as_false
from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    sizes_to_offsets,
    mix64,
    row_sums,
    find_run_offsets,
    window_hashes,
)
from tillhouse.llm.classes import find_roots
from tillhouse.llm.tasks import (
    Columns,
    to_list_array,
    map_batches,
    map_groups,
    row_key,
    materialize_and_clean_shuffle,
    iter_text_batches,
    schema_with_id,
)
from tillhouse.llm.texts import LOWERCASE_TABLE, Texts
from tillhouse.operators.joins import skew_join, filter_not_null
from tillhouse.operators.reshape import build_struct

# Per-node overhead, in n-grams, so that tiles of very short texts are also bounded in size.
_NODE_NGRAMS = 100

# Up to this many tiles, comparing a primary bucket's tile pairs is cheaper than finding its core.
_TILES_WITHOUT_CORE = 4

# Prevents floating-point rounding from admitting a node on the boundary of a core.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word n-gram sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``ngram`` words
    is a single n-gram. A pair exactly at ``threshold`` is found with probability ``recall``, and
    more similar pairs with higher probability. ``max_hashes`` and ``tile_ngrams`` control the cost.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    tile_ngrams: int = 1 << 18

    def banding(self) -> tuple[int, int]:
        """Return the most selective ``(bands, rows per band)`` that meets the target recall."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def link_similar(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``class_id``, ``class_size`` and neighbour count ``n_links``.

    A class is a connected component of the similarity graph, identified by its smallest id. A null
    or blank text has no links and forms a singleton class. Duplicate rows are linked to each other
    and all returned. Ids may be null or duplicated, other columns are ignored, texts may be of any
    length, and the DataFrame may be empty.
    """
    clusters_df = _cluster_documents(
        _add_row_keys(documents, id_column, text_column), similarity
    )
    return clusters_df.select(
        F.col("id").alias(id_column),
        F.col("leader.id").alias("class_id"),
        "class_size",
        "n_links",
    )


def similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return similar pairs of distinct n-gram sets as ``left_id``, ``right_id`` and ``jaccard``.

    Each set is identified by its smallest document id. ``right_id`` is the larger id of the pair.
    """
    texts_df = _add_row_keys(documents, id_column, text_column)
    nodes_df = _deduplicate_sketches(_compute_sketches(texts_df, similarity))
    replicated_df = _replicate_to_tile_pairs(
        texts_df, nodes_df, _assign_primary_buckets(nodes_df), similarity
    )
    id_type = dict(texts_df.dtypes)["id"]
    schema = f"one {id_type}, other {id_type}, jaccard double"
    return map_groups(
        replicated_df, "meeting", partial(_emit_similar_pairs, similarity), schema
    ).select(
        F.least("one", "other").alias("left_id"),
        F.greatest("one", "other").alias("right_id"),
        "jaccard",
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``link_similar`` class, with all columns."""
    clusters_df = _cluster_documents(
        _add_row_keys(documents, id_column, text_column), similarity
    )
    duplicates_df = materialize_and_clean_shuffle(
        clusters_df.where(F.col("key") != F.col("leader.key")).select("key")
    )
    keyed_df = documents.select(
        F.struct("*").alias("row"), row_key(id_column, text_column).alias("key")
    )
    return (
        keyed_df.dropDuplicates(["key"])
        .join(duplicates_df, "key", "left_anti")
        .select("row.*")
    )


def _add_row_keys(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(
        F.col(id_column).alias("id"),
        row_key(id_column, text_column).alias("key"),
        F.col(text_column).alias("text"),
    )


def _compute_sketches(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = schema_with_id(
        texts_df, "key binary, digest binary, size long, bands array<long>"
    )
    return materialize_and_clean_shuffle(
        map_batches(texts_df, partial(_sketch_batches, similarity), schema)
    )


def _deduplicate_sketches(sketches_df: DataFrame) -> DataFrame:
    """Return one row per distinct n-gram set, with its ``first`` document and ``copies`` count."""
    grouped = sketches_df.where(F.col("size") > 0).groupBy("digest", "size", "bands")
    first_document = F.min(
        build_struct(unnamed=F.col("id").isNull(), id=F.col("id"), key=F.col("key"))
    )
    nodes_df = grouped.agg(first_document.alias("first"), F.count("*").alias("copies"))
    return materialize_and_clean_shuffle(
        nodes_df.withColumn("node", F.monotonically_increasing_id())
    )


def _assign_primary_buckets(nodes_df: DataFrame) -> DataFrame:
    """Return nodes with shared ``buckets``, their primary bucket (``home``) and a null ``core``."""
    members_df = nodes_df.select("node", "size", F.explode("bands").alias("bucket"))
    shared_buckets_df = materialize_and_clean_shuffle(
        members_df.groupBy("bucket").count().where(F.col("count") > 1)
    )
    # Unlike an inner join, a semi join can never broadcast the exploded side.
    members_df = materialize_and_clean_shuffle(
        skew_join(members_df, shared_buckets_df, ["bucket"], "left_semi")
    )
    candidates_df = materialize_and_clean_shuffle(
        skew_join(members_df, shared_buckets_df, ["bucket"])
        .groupBy("node", "size")
        .agg(
            _most_frequent("bucket").alias("busiest"),
            F.collect_list("bucket").alias("buckets"),
        )
    )
    # Vote within each node's largest bucket so nodes that miss their cluster's largest still join it.
    votes_df = candidates_df.select(
        F.col("busiest").alias("home"), F.explode("buckets").alias("busiest")
    )
    vote_counts_df = votes_df.groupBy("busiest", "home").count()
    bucket_mapping_df = vote_counts_df.groupBy("busiest").agg(
        _most_frequent("home").alias("home")
    )
    assignments_df = skew_join(
        candidates_df, materialize_and_clean_shuffle(bucket_mapping_df), ["busiest"]
    ).drop("busiest")
    return materialize_and_clean_shuffle(assignments_df).withColumn(
        "core", F.lit(None).cast("long")
    )


def _most_frequent(column: str) -> Column:
    return F.max(F.struct("count", column))[column]


def _assign_tiles(assignments_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each node's ``tile`` and its group's count of ``tiles``. Cores are tiled separately."""
    groups_df = assignments_df.withColumn("part", F.xxhash64("home", "core"))
    total_size = F.sum(F.col("size") + _NODE_NGRAMS)
    tile_counts_df = groups_df.groupBy("part").agg(
        F.ceil(total_size / similarity.tile_ngrams).alias("tiles")
    )
    tile = F.xxhash64("part", F.pmod(F.xxhash64("node"), F.col("tiles")))
    return (
        skew_join(groups_df, tile_counts_df, ["part"])
        .withColumn("tile", tile)
        .drop("part")
    )


def _assign_cores(
    texts_df: DataFrame,
    nodes_df: DataFrame,
    assignments_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Populate ``core`` for nodes that are close to the centre of a large primary bucket."""
    large_buckets_df = _assign_tiles(assignments_df, similarity).where(
        F.col("tiles") > _TILES_WITHOUT_CORE
    )
    large_buckets_df = materialize_and_clean_shuffle(
        large_buckets_df.join(nodes_df, "node").select(
            "node", "home", "tile", "first.key"
        )
    )
    if large_buckets_df.isEmpty():
        return assignments_df
    members_df = materialize_and_clean_shuffle(
        texts_df.join(large_buckets_df, "key").dropDuplicates(["key"]).drop("key")
    )
    tiles_df = large_buckets_df.select("home", "tile").distinct()
    first_tiles_df = (
        tiles_df.groupBy("home").agg(F.min("tile").alias("tile")).drop("home")
    )
    sample_df = members_df.join(first_tiles_df, "tile", "left_semi")
    centres_df = map_groups(
        sample_df,
        "tile",
        partial(_compute_centre, similarity),
        "home long, centre binary",
    )
    tile_centres_df = skew_join(
        tiles_df, materialize_and_clean_shuffle(centres_df), ["home"]
    )
    combined_df = members_df.unionByName(tile_centres_df, allowMissingColumns=True)
    cores_df = map_groups(
        combined_df,
        "tile",
        partial(_find_core_nodes, similarity),
        "node long, core long",
    )
    return materialize_and_clean_shuffle(
        assignments_df.drop("core").join(
            materialize_and_clean_shuffle(cores_df), "node", "left"
        )
    )


def _count_core_links(nodes_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Return each core node's linked document count within its core and the core's smallest node."""
    members_df = (
        filter_not_null(assignments_df, "core")
        .join(nodes_df, "node")
        .select("node", "core", "copies")
    )
    cores_df = members_df.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    link_count = (F.col("total") - F.col("copies")).alias("linked")
    return skew_join(members_df, cores_df, ["core"]).select("node", link_count, "root")


def _plan_tile_pairs(tiled_df: DataFrame) -> DataFrame:
    """List each node's tile pairs (``meetings``), one per tile with a candidate outside its core."""
    others_df = tiled_df.withColumnsRenamed({"tile": "other", "core": "other_core"})
    bucket_tiles_df = others_df.groupBy("bucket", "other", "other_core").count()
    core_sizes_df = filter_not_null(tiled_df, "core").groupBy("bucket", "core").count()
    largest_cores_df = materialize_and_clean_shuffle(
        core_sizes_df.groupBy("bucket").agg(_most_frequent("core").alias("largest"))
    )

    # The join key prevents nodes in a bucket's largest core from pairing with that core's tiles.
    left_df = skew_join(tiled_df, largest_cores_df, ["bucket"], "left")
    left_df = left_df.withColumn(
        "in_largest", null_as_false(F.col("core") == F.col("largest"))
    )
    excludes_largest = F.col("largest").isNull() | (
        F.col("other_core") == F.col("largest")
    )
    join_flags = F.explode(
        F.when(excludes_largest, F.lit([False])).otherwise(F.lit([False, True]))
    )
    right_df = skew_join(
        bucket_tiles_df, largest_cores_df, ["bucket"], "left"
    ).withColumn("in_largest", join_flags)

    tile_pair = build_struct(
        low=F.least("tile", "other"), high=F.greatest("tile", "other")
    )
    return (
        skew_join(left_df, right_df.drop("largest"), ["bucket", "in_largest"])
        .where((F.col("tile") != F.col("other")) | (F.col("count") > 1))
        .where(~null_as_false(F.col("core") == F.col("other_core")))
        .groupBy("node", "tile")
        .agg(F.collect_set(tile_pair).alias("meetings"))
    )


def _replicate_to_tile_pairs(
    texts_df: DataFrame,
    nodes_df: DataFrame,
    assignments_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Replicate each node, with its text and bands, to each of its tile pairs (``meeting``)."""
    bucket = F.explode("buckets").alias("bucket")
    tile_pairs_df = _plan_tile_pairs(
        materialize_and_clean_shuffle(
            _assign_tiles(assignments_df, similarity).select(
                "node", "tile", "core", bucket
            )
        )
    )
    candidates_df = tile_pairs_df.join(nodes_df, "node").select(
        "node", "tile", "meetings", "copies", "bands", "first.key"
    )
    # Duplicate rows must appear only once. Join first so only candidate texts are deduplicated.
    candidate_texts_df = texts_df.join(
        materialize_and_clean_shuffle(candidates_df), "key"
    ).dropDuplicates(["key"])
    return candidate_texts_df.withColumn("meeting", F.explode("meetings")).drop(
        "meetings", "key"
    )


def _cluster_documents(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's ``id``, ``key``, class ``leader``, ``class_size`` and ``n_links``."""
    sketches_df = _compute_sketches(texts_df, similarity)
    nodes_df = _deduplicate_sketches(sketches_df)
    assignments_df = _assign_cores(
        texts_df, nodes_df, _assign_primary_buckets(nodes_df), similarity
    )
    count_fn = partial(_count_links, similarity)
    schema = "node long, linked long, root long"
    tile_links_df = map_groups(
        _replicate_to_tile_pairs(texts_df, nodes_df, assignments_df, similarity),
        "meeting",
        count_fn,
        schema,
    )
    links_df = materialize_and_clean_shuffle(
        tile_links_df.unionByName(_count_core_links(nodes_df, assignments_df))
    )

    roots_df = find_roots(links_df.where(F.col("root") < F.col("node")).drop("linked"))
    degrees_df = links_df.groupBy("node").agg(F.sum("linked").alias("linked"))
    labelled_df = nodes_df.join(degrees_df, "node", "left").join(
        roots_df, "node", "left"
    )
    labelled_df = materialize_and_clean_shuffle(
        labelled_df.select(
            "digest",
            "first",
            "copies",
            F.coalesce("root", "node").alias("root"),
            (F.zeroifnull("linked") + F.col("copies") - 1).alias("n_links"),
        )
    )
    clusters_df = labelled_df.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    joined_df = skew_join(
        sketches_df, skew_join(labelled_df, clusters_df, ["root"]), ["digest"], "left"
    )
    return joined_df.select(
        "id",
        "key",
        F.coalesce(F.col("leader").dropFields("unnamed"), F.struct("id", "key")).alias(
            "leader"
        ),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _hash_ngram_sets(texts: Texts, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit n-gram hashes of each text."""
    words = texts.translated(LOWERCASE_TABLE).words()
    word_hashes = words.hashes()
    ngram_hashes = window_hashes(word_hashes, ngram_size)
    ngram_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= ngram_size:
            sorted_hashes = np.sort(ngram_hashes[start : end - ngram_size + 1])
            ngram_sets.append(sorted_hashes[find_run_offsets(sorted_hashes)[:-1]])
        else:
            ngram_sets.append(
                window_hashes(word_hashes[start:end], max(end - start, 1))
            )
    return ngram_sets


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    num_bands, rows_per_band = similarity.banding()
    multipliers = (
        mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    for batch, texts in iter_text_batches(batches):
        ngram_sets = _hash_ngram_sets(texts, similarity.ngram)
        sizes = np.array(list(map(len, ngram_sets)))
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        # Each multiplier permutes the odd 32-bit integers.
        hashes = (np.concatenate(ngram_sets) >> 32).astype(np.uint32) | 1
        signatures = np.zeros((num_bands * rows_per_band, len(ngram_sets)), np.uint64)
        signatures[:, sizes > 0] = [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in multipliers
        ]

        buckets = np.arange(num_bands, dtype=np.uint64)[:, None]
        for row in signatures.reshape(rows_per_band, num_bands, -1):
            buckets = mix64(buckets * GOLDEN_RATIO_64 + row)
        yield {
            "id": batch["id"],
            "key": batch["key"],
            "digest": [
                hashlib.blake2b(ngram_set, digest_size=16).digest()
                for ngram_set in ngram_sets
            ],
            "size": sizes,
            "bands": to_list_array(
                buckets.T.ravel().view(np.int64),
                num_bands * np.arange(len(ngram_sets) + 1),
            ),
        }


def _compute_centre(similarity: SimilarityConfig, tile: pa.Table) -> Iterator[Columns]:
    """Yield the n-grams found in over half of a tile's nodes. Any set would be a valid centre."""
    ngram_sets = _hash_ngram_sets(Texts.of(tile["text"]), similarity.ngram)
    ngrams, node_counts = np.unique(np.concatenate(ngram_sets), return_counts=True)
    yield {
        "home": [tile["home"][0].as_py()],
        "centre": [ngrams[2 * node_counts > len(ngram_sets)].tobytes()],
    }


def _find_core_nodes(similarity: SimilarityConfig, tile: pa.Table) -> Iterator[Columns]:
    """Yield a tile's nodes within half the maximum Jaccard distance of the supplied ``centre``."""
    centre = np.frombuffer(tile["centre"].drop_null()[0].as_py(), np.uint64)
    members = tile.filter(tile["node"].is_valid())
    ngram_sets = _hash_ngram_sets(Texts.of(members["text"]), similarity.ngram)
    sizes = np.array(list(map(len, ngram_sets)))
    intersection_sizes = row_sums(
        HashIndex(centre).find(np.concatenate(ngram_sets)) >= 0, sizes_to_offsets(sizes)
    )
    distance = 1 - intersection_sizes / (sizes + len(centre) - intersection_sizes)
    core_nodes = members.filter(
        distance <= (1 - similarity.threshold) / 2 - _CORE_MARGIN
    )
    yield {
        "node": core_nodes["node"].combine_chunks(),
        "core": core_nodes["home"].combine_chunks(),
    }


def _verify_candidates(
    similarity: SimilarityConfig, seats: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(row, later matching rows, Jaccard similarities)`` for the tile pair in ``seats``."""
    ngram_sets = _hash_ngram_sets(Texts.of(seats["text"]), similarity.ngram)
    sizes = np.array(list(map(len, ngram_sets)))
    offsets = sizes_to_offsets(sizes)
    ngram_ids, distinct_ngrams = pd.factorize(np.concatenate(ngram_sets))
    bands = (
        seats["bands"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(ngram_sets), -1)
    )
    tiles = seats["tile"].to_numpy()
    is_single_tile = (tiles == tiles[0]).all()

    ngram_mask = np.zeros(len(distinct_ngrams), bool)
    for row in range(len(ngram_sets) - 1):
        is_eligible = (tiles[row + 1 :] != tiles[row]) | is_single_tile
        candidates = (
            row
            + 1
            + np.flatnonzero(is_eligible & (bands[row + 1 :] == bands[row]).any(axis=1))
        )
        if not len(candidates):
            continue
        row_ngrams = ngram_ids[offsets[row] : offsets[row + 1]]
        span_offsets = offsets[candidates[0] : candidates[-1] + 2]
        ngram_mask[row_ngrams] = True
        intersection_sizes = np.add.reduceat(
            ngram_mask.take(ngram_ids[span_offsets[0] : span_offsets[-1]]),
            span_offsets[:-1] - span_offsets[0],
        )
        ngram_mask[row_ngrams] = False
        intersection_sizes = intersection_sizes[candidates - candidates[0]]
        jaccard = intersection_sizes / (
            sizes[row] + sizes[candidates] - intersection_sizes
        )
        if (is_match := jaccard >= similarity.threshold).any():
            yield row, candidates[is_match], jaccard[is_match]


def _count_links(similarity: SimilarityConfig, seats: pa.Table) -> Iterator[Columns]:
    """Yield each matched node's linked document count and smallest reachable node in a tile pair."""
    nodes = seats["node"].to_numpy()
    copies = seats["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    for row, matches, _ in _verify_candidates(similarity, seats):
        link_counts[row] += copies[matches].sum()
        link_counts[matches] += copies[row]
        if (roots[matches] != roots[row]).any():
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    yield {
        "node": nodes[link_counts > 0],
        "linked": link_counts[link_counts > 0],
        "root": roots[link_counts > 0],
    }


def _emit_similar_pairs(
    similarity: SimilarityConfig, seats: pa.Table
) -> Iterator[Columns]:
    ids = seats["id"].combine_chunks()
    for row, matches, jaccard in _verify_candidates(similarity, seats):
        source_ids = ids.take(np.full(len(matches), row))
        yield {"one": source_ids, "other": ids.take(matches), "jaccard": jaccard}
