from functools import cache
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    load_reference_encoder,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
)
from tests.support import assert_same_rows, get_executed_plan, table
from tillhouse.llm.texts import Texts
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vocabularies import (
    JsonVocabulary,
    SentencePieceVocabulary,
    TokenCache,
)

TOKENIZERS = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [*" \n\r\t'.,;<|>=1sAé▁Σ日🙂\u0301\u0338\u00a0\u2028\x1c\x85"]
FRAGMENTS += ["the", "<|endoftext|>", "<s>"]


@cache
def tiny_cache_and_library(name):
    vocabulary_cls = (
        SentencePieceVocabulary if name.endswith(".model") else JsonVocabulary
    )
    vocabulary = vocabulary_cls(Path(tokenizer_path(name)).read_bytes())
    assert vocabulary.separable.any()
    return TokenCache(vocabulary, slot_bits=4, pool_ids=64), load_reference_encoder(
        name
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4)
)
def test_splitting_and_caching_preserve_token_ids(name, texts):
    token_cache, encode = tiny_cache_and_library(name)
    ids, offsets = token_cache.ids(Texts.joined([text.encode() for text in texts]))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(encode, texts)
    )


def test_batched_encoding_matches_per_word_encoding():
    vocabulary = JsonVocabulary(Path(tokenizer_path("word_bpe_49k.json")).read_bytes())
    words = [
        f" {word}".encode()
        for word in generate_text(2000, 0, "ba Ké li ñu ß 日 Σ").split()
    ]
    # Lowercasing splits the first word into three parts. The last is intentionally invalid UTF-8.
    words[100:100] = [
        " İstanbul".encode(),
        b"\nline",
        b" it's",
        b" ",
        b"",
        b" a1",
        b" a\xff",
    ]
    with patch.object(vocabulary, "encode", wraps=vocabulary.encode) as encode_spy:
        ids, offsets = vocabulary.encode_ragged(Texts.joined(words))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == vocabulary.encode(words)
    assert (
        sum(len(call.args[0]) for call in encode_spy.call_args_list) < len(words) / 10
    )


@pytest.mark.parametrize("name, table_entries", [*zip(TOKENIZERS, [1000, 0, 3])])
def test_counts_match_reference_encoder_for_any_lookup_table_size(
    spark, name, table_entries
):
    encode = load_reference_encoder(name)
    assert_same_rows(
        count_tokens(
            create_documents_df(spark, make_edge_case_rows()),
            name,
            table_entries=table_entries,
        ),
        [
            (doc_id, len((text or "").encode()), len(encode(text)))
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_count_tokens_avoids_shuffle_and_handles_empty_input(spark):
    corpus_df = table(spark, [(1, "a b"), (2, "c")], "doc_id long, text string")
    assert "Exchange" not in get_executed_plan(count_tokens(corpus_df, TOKENIZERS[0]))
    assert count_tokens(create_documents_df(spark, []), TOKENIZERS[0]).collect() == []
