import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    load_reference_encoder,
    make_edge_case_rows,
    generate_text,
)
from tillhouse.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tillhouse.llm.token_files import read_token_files, write_token_files

TOKENIZER = "word_bpe_49k.json"


def bits_per_id(ids, vocabulary_size=50_000):
    block = encode_block(np.array(ids), vocabulary_size)
    assert decode_block(block).tolist() == list(ids)
    return 8 * len(block) / len(ids)


@pytest.mark.parametrize("count", [1, 2, 511, 512, 513, 5000])
@pytest.mark.parametrize("vocabulary_size", [1, 3, 49_408, 200_000])
def test_blocks_round_trip_across_lengths_and_vocabulary_sizes(count, vocabulary_size):
    bits_per_id(
        np.random.default_rng(count).integers(vocabulary_size, size=count),
        vocabulary_size,
    )


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    assert bits_per_id(rng.integers(16, size=100_000)) < 4.6
    assert bits_per_id(np.tile(rng.permutation(1000), 100)) < 1
    # Each ID is determined by the previous two, so an order-1 context cannot predict it.
    ids = [0, 1]
    for _ in range(959):
        ids.append((ids[-1] + 7 * ids[-2]) % 31)
    assert len(set(zip(ids, ids[1:]))) > 900 and bits_per_id(ids * 100) < 1


def test_detects_corruption_at_any_block_offset():
    block = encode_block(np.arange(40), 100)
    # Deliberately corrupt each byte in turn by flipping one bit.
    for offset in range(len(block)):
        with pytest.raises(CorruptBlockError):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
    body = block[:12] + b"\0\0\0\0" + block[16:-4]
    with pytest.raises(CorruptBlockError, match="ids"):
        decode_block(body + zlib.crc32(body).to_bytes(4, "little"))
    with pytest.raises(ValueError, match="vocabulary"):
        encode_block(np.array([100]), 100)


@pytest.mark.parametrize("tokenizer", [TOKENIZER, "piece_bpe_32k.model"])
def test_files_contain_reference_token_ids_in_document_order(
    spark, tmp_path, tokenizer
):
    rows = make_edge_case_rows() + [(1000 - i, generate_text(80, i)) for i in range(60)]
    path = str(tmp_path / "tokens")
    write_token_files(
        create_documents_df(spark, rows), path, tokenizer, 2, block_ids=3000
    )

    rows.sort(key=lambda row: -1 if row[0] is None else row[0])
    encode = load_reference_encoder(tokenizer)
    ids_per_doc = [encode(text) + [2] for _, text in rows]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, ids_per_doc)
    ]
    assert (
        list(map(tuple, read_token_files(spark, path).orderBy("start").collect()))
        == expected
    )
    assert pq.read_table(path).num_rows > 3


def test_read_fails_on_corrupt_file_and_write_fails_on_existing_path(spark, tmp_path):
    corpus_df = create_documents_df(spark, [(1, "some text")])
    valid_path = str(tmp_path / "sound")
    write_token_files(corpus_df, valid_path, TOKENIZER, 2)
    corrupt_df = spark.read.parquet(valid_path).withColumn(
        "block", F.substring("block", 1, 24)
    )
    corrupt_df.write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()
    with pytest.raises(Exception, match="already exists"):
        write_token_files(corpus_df, valid_path, TOKENIZER, 2)


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []), str(tmp_path / "tokens"), TOKENIZER, 2
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
