"""Exact token counts in one map-only pass, with the tokenizer called only for rare pre-tokens."""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import HashIndex, row_sums
from tillhouse.llm.tasks import Columns, map_batches, iter_text_batches, schema_with_id
from tillhouse.llm.texts import Texts, Words
from tillhouse.llm.vocabularies import (
    BroadcastVocabulary,
    TokenCache,
    Vocabulary,
    broadcast_vocabulary,
)

# Limits on the candidates sampled for the lookup table. They affect its hit rate, never the counts.
_CANDIDATES_PER_DOCUMENT = 128
_MAX_CANDIDATE_LENGTH = 32


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    table_entries: int = 1 << 17,
    sample_documents: int = 2000,
) -> DataFrame:
    """Return each document's id, UTF-8 size ``n_bytes`` and ``n_tokens``, excluding BOS and EOS.

    Counts match those from running the tokenizer library on the full text. Each pre-token is looked
    up in a broadcast table of at most ``table_entries`` frequent pre-tokens, then in the worker's
    cache, which calls the library on a miss. No shuffle is needed. The table is built from about
    ``sample_documents`` documents; its contents affect only performance.

    Null texts are treated as empty. Duplicate rows are preserved, ids may be null, other columns
    are ignored, texts may be of any length, and the input may be empty.
    """
    spark = documents.sparkSession
    vocabulary = broadcast_vocabulary(spark, tokenizer)
    texts_df = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    frequent_pre_tokens = _find_frequent_pre_tokens(
        texts_df, vocabulary, table_entries, sample_documents
    )
    table = spark.sparkContext.broadcast(
        _TokenCountTable(vocabulary.open(), frequent_pre_tokens)
    )
    schema = schema_with_id(texts_df, "n_bytes long, n_tokens long")
    counts_df = map_batches(
        texts_df, partial(_count_batch_tokens, vocabulary, table), schema
    )
    return counts_df.withColumnRenamed("id", id_column)


class _TokenCountTable:
    """Lookup table from pre-token hash to token count. The pre-tokens themselves are not stored."""

    def __init__(self, vocabulary: Vocabulary, pre_tokens: Texts):
        hashes = Words(
            pre_tokens, pre_tokens.bounds[:-1], pre_tokens.bounds[1:]
        ).hashes()
        order = np.argsort(hashes)
        token_counts = np.array(
            list(map(len, vocabulary.encode(list(pre_tokens)))), np.int16
        )
        self._index = HashIndex(hashes[order])
        self._lengths = np.append(token_counts[order], np.int16(-1))

    def lengths(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or -1 if it is not in the table."""
        return self._lengths[self._index.find(hashes)].astype(np.int32)


def _find_frequent_pre_tokens(
    texts_df: DataFrame,
    vocabulary: BroadcastVocabulary,
    max_entries: int,
    sample_documents: int,
) -> Texts:
    sample_df = texts_df.select("text").sample(
        min(sample_documents / max(texts_df.count(), 1), 1.0), 0
    )
    candidates_df = map_batches(
        sample_df,
        partial(_select_candidate_pre_tokens, vocabulary),
        "pre_token binary, uses long",
    )
    totals = candidates_df.toArrow().group_by("pre_token").aggregate([("uses", "sum")])
    return Texts.of(
        totals.sort_by([("uses_sum", "descending")])["pre_token"][:max_entries]
    )


def _select_candidate_pre_tokens(
    vocabulary: BroadcastVocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    frequencies, n_documents = Counter(), 0
    for _, texts in iter_text_batches(batches):
        n_documents += len(texts)
        pre_tokens = vocabulary.open().pre_tokens(texts)
        frequencies.update(
            pre_tokens.spelled(
                pre_tokens.ends - pre_tokens.starts <= _MAX_CANDIDATE_LENGTH
            )
        )
    if candidates := dict(
        frequencies.most_common(_CANDIDATES_PER_DOCUMENT * n_documents)
    ):
        yield {"pre_token": list(candidates), "uses": list(candidates.values())}


def _count_batch_tokens(
    vocabulary: BroadcastVocabulary, table: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch, texts in iter_text_batches(batches):
        pre_tokens = vocabulary.open().pre_tokens(texts)
        hashes = pre_tokens.hashes()
        token_counts = table.value.lengths(hashes)
        miss_indices = np.flatnonzero(token_counts < 0)
        token_counts[miss_indices] = vocabulary.build(TokenCache).sizes(
            pre_tokens, miss_indices, hashes[miss_indices]
        )
        n_tokens = row_sums(token_counts, pre_tokens.bounds)
        yield {
            "id": batch["id"],
            "n_bytes": np.diff(texts.bounds),
            "n_tokens": n_tokens,
        }
