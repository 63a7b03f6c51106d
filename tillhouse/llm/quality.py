"""Document quality classifier: a factorisation machine over word, structure and metadata features.

Each pairwise feature interaction is the dot product of two low-dimensional factor vectors. The sum
of all interactions equals half the difference between the square of the factors' sum and the sum of
their squares, so it can be computed in time linear in the number of features (Rendle, 2010).
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.llm.arrays import offsets_to_row_indices, row_sums
from tillhouse.llm.sparse import SPARSE_SCHEMA, SparseRows
from tillhouse.llm.tasks import (
    Columns,
    annotate_rows,
    map_batches,
    materialize_and_clean_shuffle,
    iter_text_batches,
)
from tillhouse.llm.texts import LOWERCASE_TABLE, Texts
from tillhouse.operators.sampling import sample_rows

_WORD_BITS = 15
_METADATA_SLOTS = 1024
_NUM_KNOTS = 12

# Byte classes whose proportions in a text are used as features. Any other byte counts as a symbol.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".,;:'\"-()",
    b"!?",
)
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6
_NUM_TEXT_FEATURES = (1 << _WORD_BITS) + _NUM_STATISTICS * _NUM_KNOTS

_ROWS_PER_SHARD = 2500
_AVERAGINGS, _EPOCHS_BETWEEN = 2, 3
_LEARNING_RATE, _DECAY = 0.05, 2e-3

# Weight words below a single statistic so that the many rare words do not overfit noisy labels.
_WORD_WEIGHT = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. Each row of ``parameters`` is a feature's linear weight, then its factors."""

    parameters: np.ndarray
    metadata_columns: list[str]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = (),
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    factors: int = 8,
    sample_labels: int = 20_000,
) -> QualityModel:
    """Train on the full text of up to ``sample_labels`` labelled documents, sampled by hash.

    Shards of the sample are trained in parallel with AdaGrad, and their parameters are averaged
    every few epochs. Only labels of 0 or 1 with a non-null id are used. Duplicate ids are
    deduplicated and their labels averaged. If no document is labelled, every score is 0.5.
    """
    sc = documents.sparkSession.sparkContext
    label = F.col(label_column).cast("double")
    valid_labels = labels.filter(F.col(id_column).isNotNull() & label.isin(0, 1))
    mean_labels = valid_labels.groupBy(F.col(id_column).alias("id")).agg(
        F.avg(label).alias("label")
    )
    training_labels = sample_rows(
        materialize_and_clean_shuffle(mean_labels), sample_labels
    ).withColumn("draw", F.xxhash64("id"))
    texts = documents.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        _hash_metadata(documents, metadata_columns).alias("metadata"),
    )
    schema = f"draw long, label double, {SPARSE_SCHEMA}"
    examples = map_batches(
        texts.join(F.broadcast(training_labels), "id"), _build_training_examples, schema
    )
    examples = materialize_and_clean_shuffle(examples.dropDuplicates(["draw"]))

    shape = (_NUM_TEXT_FEATURES + _METADATA_SLOTS * len(metadata_columns), 1 + factors)
    num_shards = math.ceil(examples.count() / _ROWS_PER_SHARD)
    if num_shards == 0:
        return QualityModel(np.zeros(shape, np.float32), list(metadata_columns))
    parameters = np.random.default_rng(0).normal(0, 0.01, shape).astype(np.float32)
    sharded = examples.repartitionById(
        num_shards, F.pmod("draw", F.lit(num_shards)).cast("int")
    )
    for round_index in range(_AVERAGINGS):
        broadcast_params = sc.broadcast(parameters)
        shard_params = map_batches(
            sharded,
            partial(_train_shard, broadcast_params, round_index),
            "parameters binary",
        ).collect()
        broadcast_params.destroy()
        parameters = np.mean(
            [np.frombuffer(row[0], np.float32) for row in shard_params], axis=0
        )
        parameters = parameters.reshape(shape)
    return QualityModel(parameters, list(metadata_columns))


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id and ``score``, the predicted probability that its label is 1.

    Null text is scored as empty text, and null metadata is treated as a regular value. Duplicate
    rows are preserved and other columns are ignored. Null ids, texts of any length and empty input
    are supported. No shuffle is required.
    """
    required_columns = dict.fromkeys([id_column, text_column, *model.metadata_columns])
    scored = _score_documents(documents.select(*required_columns), model, text_column)
    return scored.select(F.col("row")[id_column].alias(id_column), "found.score")


def filter_by_quality_score(
    documents: DataFrame,
    model: QualityModel,
    min_score: float,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that score at least ``min_score``, preserving all columns."""
    scored = _score_documents(documents, model, text_column)
    return scored.filter(F.col("found.score") >= min_score).select("row.*")


def evaluate_factorization_machine(
    parameters: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log-odds and the weighted sum of parameters for one row's active features."""
    sums = weights @ parameters
    terms = (weights[:, None] * parameters[:, 1:]).ravel()
    return float(sums[0] + (sums[1:] @ sums[1:] - terms @ terms) / 2), sums


def _score_documents(
    documents: DataFrame, model: QualityModel, text_column: str
) -> DataFrame:
    broadcast_params = documents.sparkSession.sparkContext.broadcast(model.parameters)
    metadata = _hash_metadata(documents, model.metadata_columns)
    return annotate_rows(
        documents,
        partial(_score_batch, broadcast_params),
        "score double",
        text_column,
        metadata,
    )


def _score_batch(shared: Broadcast, texts: Texts, metadata: pa.Array) -> Columns:
    log_odds = (
        evaluate_factorization_machine(shared.value.take(features, axis=0), weights)[0]
        for features, weights in _extract_features(texts, metadata)
    )
    return {"score": list(map(_sigmoid, log_odds))}


def _build_training_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch, texts in iter_text_batches(batches):
        passthrough_columns = {"draw": batch["draw"], "label": batch["label"]}
        yield passthrough_columns | _extract_features(
            texts, batch["metadata"]
        ).columns()


def _train_shard(
    shared: Broadcast, done: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Run AdaGrad on one shard. The training order is independent of the input row order."""
    shard = {}
    for batch in batches:
        examples = zip(batch["label"].to_pylist(), SparseRows.of(batch))
        shard.update(zip(batch["draw"].to_pylist(), examples))
    parameters = shared.value.copy()
    squared_grad_sums = np.full_like(parameters, 0.1)
    rng = np.random.default_rng(done)
    learning_rate = _LEARNING_RATE / (1 + done)
    for _ in range(_EPOCHS_BETWEEN):
        for id_hash in rng.permutation(sorted(shard)).tolist():
            label, (features, weights) = shard[id_hash]
            active_params = parameters.take(features, axis=0)
            log_odds, sums = evaluate_factorization_machine(active_params, weights)
            log_odds_grad = weights[:, None] * (sums - weights[:, None] * active_params)
            log_odds_grad[:, 0] = weights
            gradient = (
                _sigmoid(log_odds) - label
            ) * log_odds_grad + _DECAY * active_params
            squared_grad_sums[features] = accumulator = (
                squared_grad_sums.take(features, axis=0) + gradient * gradient
            )
            parameters[features] = active_params - learning_rate * gradient / np.sqrt(
                accumulator
            )
    if shard:
        yield {"parameters": [parameters.tobytes()]}


def _extract_features(texts: Texts, metadata: pa.Array) -> SparseRows:
    """Build sparse features from hashed words, text statistics and metadata.

    Each statistic is linearly interpolated between its two nearest knots.
    """
    words = texts.translated(LOWERCASE_TABLE).words()
    hashes = words.hashes()
    row_indices = offsets_to_row_indices(words.bounds).astype(np.uint32)
    keys = row_indices << _WORD_BITS | (hashes >> (64 - _WORD_BITS)).astype(np.uint32)
    counts = SparseRows.counted(keys, len(texts), _WORD_BITS)
    bag_of_words = counts.to_unit_length(1 + np.log(counts.weights))
    bag_of_words = replace(bag_of_words, weights=_WORD_WEIGHT * bag_of_words.weights)

    is_repeat = np.zeros(len(keys), bool)
    is_repeat[1:] = keys[1:] == keys[:-1]
    positions = _compute_text_statistics(
        texts, counts, row_sums(is_repeat, words.bounds)
    ) * (_NUM_KNOTS - 1)
    lower_knots = np.minimum(positions.astype(np.int64), _NUM_KNOTS - 2)
    knot_features = (
        (1 << _WORD_BITS) + _NUM_KNOTS * np.arange(_NUM_STATISTICS) + lower_knots
    )

    slots = metadata.flatten().to_numpy().reshape(len(texts), -1)
    return bag_of_words.extended(
        np.hstack([knot_features, knot_features + 1, _NUM_TEXT_FEATURES + slots]),
        np.hstack(
            [lower_knots + 1 - positions, positions - lower_knots, np.ones(slots.shape)]
        ),
    )


def _compute_text_statistics(
    texts: Texts, counts: SparseRows, num_repeats: np.ndarray
) -> np.ndarray:
    """Compute structural statistics for each text, scaled to [0, 1].

    ``num_repeats`` is the number of words in each text that repeat the preceding word.
    """
    class_keys = np.arange(len(texts)).repeat(np.diff(texts.bounds)) * (
        len(_BYTE_CLASSES) + 1
    )
    class_keys += texts.translated(_BYTE_TO_CLASS).data
    class_counts = np.bincount(
        class_keys, minlength=len(texts) * (len(_BYTE_CLASSES) + 1)
    )
    num_bytes = np.maximum(np.diff(texts.bounds), 1)
    num_words = row_sums(counts.weights, counts.bounds)
    safe_num_words = np.maximum(num_words, 1)
    statistics = [
        *np.sqrt(class_counts.reshape(len(texts), -1).T / num_bytes),
        np.log1p(num_words) / 12,
        num_bytes / safe_num_words / 16,
        np.diff(counts.bounds) / safe_num_words,
        np.sqrt(row_sums(counts.weights * (counts.weights - 1), counts.bounds))
        / safe_num_words,
        np.sqrt(num_repeats / safe_num_words),
    ]
    return np.clip(np.stack(statistics, axis=1), 0, 1)


def _hash_metadata(documents: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value to a feature slot, first bucketing numbers by order of magnitude."""
    slots = []
    for position, name in enumerate(columns):
        value = F.col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = F.rint(F.signum(value) * F.log2(F.abs(value.cast("double")) + 1))
        slots.append(
            F.pmod(F.xxhash64(value), F.lit(_METADATA_SLOTS))
            + position * _METADATA_SLOTS
        )
    return F.array(*slots).cast("array<long>")


def _sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2
