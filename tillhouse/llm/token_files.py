"""Read and write a tokenized corpus as compressed binary blocks, ordered by document id.

Each task writes one shard: a Parquet file in which each row holds a ``range_coder`` block and the
ids and sizes of its documents. Parquet is only the container format. It makes shard writes atomic,
and lets a reader split a shard or sum its sizes without reading any blocks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.range_coder import decode_block, encode_block
from tillhouse.llm.tasks import Columns, to_list_array, map_batches, iter_text_batches
from tillhouse.llm.texts import Texts
from tillhouse.llm.vocabularies import (
    BroadcastVocabulary,
    TokenCache,
    broadcast_vocabulary,
)

# Blocks are large and already compressed, so limit Parquet's buffering and disable re-encoding.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_ids: int = 1 << 21,
) -> None:
    """Tokenize each text without special tokens, append ``end_id``, and write to a new directory.

    A block holds whole documents and is flushed soon after reaching ``block_ids`` tokens. A null
    text is treated as empty and produces only ``end_id``. Null ids sort first, and rows with
    duplicate ids are all kept, ordered by text hash. Other columns are ignored, texts may be of any
    length, and empty input produces a directory with no blocks.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer)
    texts_df = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    sort_keys = ("id", F.xxhash64("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = (
        f"shard int, shard_start long, n_ids long, doc_ids array<{dict(texts_df.dtypes)['id']}>,"
        " doc_sizes array<long>, block binary"
    )
    blocks_df = map_batches(
        sorted_df, partial(_write_shard, vocabulary, end_id, block_ids), schema
    )
    blocks_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, id_column: str = "doc_id", packed: bool = False
) -> DataFrame:
    """Read each document's id, ``start``, ``n_tokens`` and ``ids``. A corrupt block fails the read.

    ``start`` is the total token count of all preceding documents. With ``packed``, ``ids`` holds
    unsigned little-endian 32-bit integers as bytes instead of an array.
    """
    blocks_df = spark.read.parquet(path)
    # Safe to collect: one number per file takes less memory than the file listing itself.
    shard_sizes = dict(sorted(blocks_df.groupBy("shard").agg(F.sum("n_ids")).collect()))
    shard_starts = spark.sparkContext.broadcast(
        dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))
    )
    id_type = blocks_df.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"id {id_type}, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    documents = map_batches(
        blocks_df, partial(_read_blocks, shard_starts, packed), schema
    )
    return documents.withColumnRenamed("id", id_column)


def _write_shard(
    vocabulary: BroadcastVocabulary,
    end_id: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    tokens_written = 0
    for parts in _iter_block_parts(vocabulary, end_id, block_ids, batches):
        doc_ids, doc_sizes, token_ids = zip(*parts)
        doc_sizes = np.concatenate(doc_sizes)
        token_ids = np.concatenate(token_ids)
        list_offsets = np.array([0, len(doc_sizes)])
        yield {
            "shard": [TaskContext.get().partitionId()],
            "shard_start": [tokens_written],
            "n_ids": [len(token_ids)],
            "doc_ids": to_list_array(pa.concat_arrays(doc_ids), list_offsets),
            "doc_sizes": to_list_array(doc_sizes, list_offsets),
            "block": [encode_block(token_ids, max(vocabulary.open().size, end_id + 1))],
        }
        tokens_written += len(token_ids)


def _iter_block_parts(
    vocabulary: BroadcastVocabulary,
    end_id: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Yield one list per block, holding (document ids, document sizes, token ids) per batch."""
    parts, tokens_buffered = [], 0
    for batch, texts in iter_text_batches(batches, max(block_ids // 4, 1)):
        token_ids, offsets = vocabulary.build(TokenCache).ids(texts)
        parts.append(
            (
                batch["id"],
                np.diff(offsets) + 1,
                np.insert(token_ids, offsets[1:], end_id),
            )
        )
        tokens_buffered += len(token_ids) + len(texts)
        if tokens_buffered >= block_ids:
            yield parts
            parts, tokens_buffered = [], 0
    if parts:
        yield parts


def _read_blocks(
    shard_starts: Broadcast, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for row in batch.to_struct_array():
            token_ids = decode_block(row["block"].as_py())
            offsets = sizes_to_offsets(row["doc_sizes"].values.to_numpy())
            block_start = (
                shard_starts.value[row["shard"].as_py()] + row["shard_start"].as_py()
            )
            packed_ids = Texts(
                token_ids.astype("<i4", copy=False).view(np.uint8), 4 * offsets
            )
            yield {
                "id": row["doc_ids"].values,
                "start": block_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (
                    packed_ids.to_arrow()
                    if packed
                    else to_list_array(token_ids, offsets)
                ),
            }
