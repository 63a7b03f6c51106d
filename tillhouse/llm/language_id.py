"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each
language is clustered with spherical k-means so that its scripts or registers get separate centroids.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import sizes_to_offsets, offsets_to_row_indices
from tillhouse.llm.sparse import SPARSE_SCHEMA, SparseRows
from tillhouse.llm.tasks import (
    Columns,
    map_batches,
    materialize_and_clean_shuffle,
    iter_text_batches,
    schema_with_id,
)
from tillhouse.llm.texts import Texts

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_HASH_BITS = 16
_MAX_CENTROIDS = 512
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CELL_SCHEMA = "cell long, total double"


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length ``centroids`` as columns, with each cluster's language and mean cosine similarity."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    cohesion: np.ndarray


def fit_language_model(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
    tolerance: float = 2e-3,
) -> LanguageModel:
    """Compute IDF weights from all labelled texts and cluster a bounded sample of each language.

    Samples about ``sample_per_language`` distinct, untruncated texts, or all if there are fewer.
    K-means runs until the mean cosine similarity to the centroids improves by less than
    ``tolerance``. Rows with a null language or no letters are ignored. If no rows remain, the model
    has no languages.
    """
    labelled_df = documents.select(
        F.col(language_column).cast("string").alias("language"),
        F.col(text_column).alias("text"),
        F.xxhash64(text_column).alias("draw"),
    ).filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    max_languages = _MAX_CENTROIDS // centroids_per_language
    text_counts = labelled_df.groupBy("language").agg(F.approx_count_distinct("draw"))
    text_counts = dict(text_counts.orderBy("language").take(max_languages + 1))
    if len(text_counts) > max_languages:
        raise ValueError(f"a model holds at most {_MAX_CENTROIDS} centroids")
    if not text_counts:
        return LanguageModel(
            np.ones(1 << _HASH_BITS), np.zeros((1 << _HASH_BITS, 0)), [], np.zeros(0)
        )

    language_index = (
        F.array_position(F.lit(list(text_counts)), F.col("language")) - 1
    ).cast("int")
    is_sampled = (
        F.pmod("draw", F.lit(list(text_counts.values()))[language_index])
        < sample_per_language
    )
    initial_cluster = F.pmod(F.xxhash64("draw"), F.lit(centroids_per_language))
    sample_df = labelled_df.filter(is_sampled).select(
        (language_index * centroids_per_language + initial_cluster).alias("start"),
        "text",
    )
    counts_df = materialize_and_clean_shuffle(
        map_batches(
            sample_df.distinct(),
            _count_ngrams_in_batches,
            f"start long, {SPARSE_SCHEMA}",
        )
    )

    idf = _compute_idf(labelled_df.select("text"))
    languages = [
        language for language in text_counts for _ in range(centroids_per_language)
    ]
    initial_centroids = np.zeros((1 << _HASH_BITS, len(languages)), np.float32)
    model = LanguageModel(idf, initial_centroids, languages, np.zeros(len(languages)))
    mean_cosine = 0.0
    improvement = 1.0
    while improvement > tolerance:
        model, cluster_sizes = _update_centroids(
            counts_df, model, centroids_per_language
        )
        improvement = (
            model.cohesion @ cluster_sizes / max(cluster_sizes.sum(), 1) - mean_cosine
        )
        mean_cosine += improvement
    nonempty_clusters = np.flatnonzero(model.cohesion)
    centroids = np.ascontiguousarray(model.centroids[:, nonempty_clusters])
    return LanguageModel(
        idf,
        centroids,
        [languages[i] for i in nonempty_clusters],
        model.cohesion[nonempty_clusters],
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_closeness: float = 0.35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Predict the language of each document.

    Returns the document id, ``nearest`` language, cosine ``score``, ``rejected`` and ``language``.
    A text is rejected, with ``language`` set to ``und``, if its score is below ``min_closeness``
    times the nearest cluster's mean cosine similarity. If the text is null or has no letters, or
    the model has no languages, the score is 0 and both language columns are ``und``.
    Ties go to the language that sorts first. Duplicate rows are preserved, ids may be null, other
    columns are ignored, texts may be of any length, and the DataFrame may be empty.
    """
    texts_df = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    classify_fn = partial(
        _classify_batches,
        documents.sparkSession.sparkContext.broadcast(model),
        min_closeness,
    )
    schema = schema_with_id(texts_df, "nearest string, score double, rejected boolean")
    language = F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("nearest"))
    predictions_df = map_batches(texts_df, classify_fn, schema).withColumn(
        "language", language
    )
    return predictions_df.withColumnRenamed("id", id_column)


def _compute_idf(texts_df: DataFrame) -> np.ndarray:
    doc_freqs = _sum_partial_matrices(
        map_batches(texts_df, _count_document_frequencies, _CELL_SCHEMA), 1
    )[0]
    return np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count the documents containing each n-gram. The last cell holds the total document count."""
    doc_freqs = np.zeros((1 << _HASH_BITS) + 1)
    for _, texts in iter_text_batches(batches):
        doc_freqs += np.bincount(
            _count_ngrams(texts).features, minlength=len(doc_freqs)
        )
        doc_freqs[-1] += len(texts)
    yield _to_sparse_cells(doc_freqs)


def _to_sparse_cells(sums: np.ndarray) -> Columns:
    cells = np.flatnonzero(sums)
    return {"cell": cells, "total": sums.flat[cells]}


def _sum_partial_matrices(partial_sums_df: DataFrame, num_rows: int) -> np.ndarray:
    """Sum the per-task matrices on the executors. The result size is independent of the data."""
    cells, totals = partial_sums_df.groupBy("cell").sum("total").toArrow().columns
    sums = np.zeros((num_rows, (1 << _HASH_BITS) + 1), np.float32)
    sums.flat[cells.to_numpy()] = totals.to_numpy()
    return sums


def _update_centroids(
    counts_df: DataFrame, model: LanguageModel, per_language: int
) -> tuple[LanguageModel, np.ndarray]:
    """Run one k-means iteration for all languages and return the new model and cluster sizes."""
    broadcast_model = counts_df.sparkSession.sparkContext.broadcast(model)
    sum_fn = partial(_sum_cluster_members, broadcast_model, per_language)
    sums = _sum_partial_matrices(
        map_batches(counts_df, sum_fn, _CELL_SCHEMA), len(model.languages)
    )
    broadcast_model.destroy()
    cluster_sizes = sums[:, -1]
    norms = np.linalg.norm(sums[:, :-1], axis=1)
    centroids = np.ascontiguousarray(sums[:, :-1].T / np.maximum(norms, 1e-9))
    return (
        replace(
            model, centroids=centroids, cohesion=norms / np.maximum(cluster_sizes, 1)
        ),
        cluster_sizes,
    )


def _sum_cluster_members(
    shared: Broadcast, per_language: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Sum vectors by nearest centroid within their language. The last column holds cluster sizes."""
    model = shared.value
    sums = np.zeros((len(model.languages), (1 << _HASH_BITS) + 1), np.float32)
    for batch in batches:
        vectors = _compute_tfidf_vectors(SparseRows.of(batch), model.idf)
        for initial_cluster, (features, weights) in zip(
            batch["start"].to_pylist(), vectors
        ):
            language_offset = initial_cluster - initial_cluster % per_language
            cosines = (
                weights
                @ model.centroids[
                    features, language_offset : language_offset + per_language
                ]
            )
            nearest = (
                language_offset + cosines.argmax() if cosines.any() else initial_cluster
            )
            sums[nearest, features] += weights
            sums[nearest, -1] += 1
    yield _to_sparse_cells(sums)


def _classify_batches(
    shared: Broadcast, min_closeness: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    model = shared.value
    labels = pa.array([*model.languages, UNDETERMINED])
    thresholds = np.append(min_closeness * model.cohesion, np.inf)
    for batch, texts in iter_text_batches(batches):
        nearest = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        for row, (features, weights) in enumerate(
            _compute_tfidf_vectors(_count_ngrams(texts), model.idf)
        ):
            if len(features) and model.languages:
                cosines = weights @ model.centroids.take(features, axis=0)
                nearest[row] = best = cosines.argmax()
                scores[row] = min(cosines[best], 1)
        yield {
            "id": batch["id"],
            "nearest": labels.take(nearest),
            "score": scores,
            "rejected": scores < thresholds[nearest],
        }


def _count_ngrams_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch, texts in iter_text_batches(batches):
        yield {"start": batch["start"]} | _count_ngrams(texts).columns()


def _compute_tfidf_vectors(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    return counts.to_unit_length(
        (1 + np.log(counts.weights)) * idf.take(counts.features)
    )


def _count_ngrams(texts: Texts) -> SparseRows:
    """Count lower-cased character n-grams, collapsing each run of non-letters to one separator."""
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    code_points = _build_lowercase_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    offsets = sizes_to_offsets(list(map(len, padded)))
    keep = code_points != 0
    keep[1:] |= code_points[:-1] != 0
    keep[offsets[:-1]] = True
    keep = np.flatnonzero(keep)
    code_points = code_points[keep]
    offsets = np.searchsorted(keep, offsets)
    row_bits = offsets_to_row_indices(offsets).astype(np.uint32) << _HASH_BITS

    hashes = code_points * _HASH_MULTIPLIER
    keys = [(row_bits | hashes >> (32 - _HASH_BITS))[np.flatnonzero(code_points != 0)]]
    for shift in range(1, _MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[shift:] + _HASH_MULTIPLIER
        ) * _HASH_MULTIPLIER
        keys.append(
            (row_bits[shift:] | hashes >> (32 - _HASH_BITS))[
                row_bits[shift:] == row_bits[:-shift]
            ]
        )
    return SparseRows.counted(np.concatenate(keys), len(texts), _HASH_BITS)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lower case and non-letters to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = list(filter(str.isalpha, map(chr, range(len(table)))))
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table
