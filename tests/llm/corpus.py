"""Small synthetic corpora and helpers for the tests."""

import os
import random
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.support import table

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "found",
    "spans",
    "score",
    "bucket",
    "rule",
    "host",
    "rank",
    "size",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "  Two  spaces, a\ttab\r\nand a trailing one ",
    "It's <|endoftext|> and <s> and </s>, don't <|startoftext|>stop... 12,345.6!",
    "Ünïcödé ﬁ é e\u0301 \u0301 İstanbul ΟΔΟΣ 日本語のテキスト 🙂🙃 \x00 \u00a0  x\u3000y",
    "x" * 3000,
    "word " * 400,
]


def generate_text(
    num_words: int, seed: int, syllables: str = "ba ke li mo nu ra se ti vo zu an el"
) -> str:
    """Generate random words with enough variety to avoid accidental duplicate n-grams."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def create_documents_df(spark, rows, num_partitions: int = 3):
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns that clash with internal names."""
    return add_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), num_partitions
    )


def add_conflicting_columns(df, num_partitions: int = 3):
    extra_columns = (
        f"'{name}' AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns).repartition(num_partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with the edge-case texts, a very long document, a duplicate and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(60_000, 1)),
        (4, EDGE_CASE_TEXTS[4]),
        (None, "no id"),
    ]


def load_sentencepiece_model(
    name: str = "piece_bpe_32k.model",
) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(name))


def load_reference_encoder(name: str):
    """Return a function that encodes text to token IDs using the tokenizer's library directly."""
    if name.endswith(".model"):
        model = load_sentencepiece_model(name)
        return lambda text: model.encode(text or "")
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
