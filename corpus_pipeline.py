"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the
standard tables. Every stage except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.piece_sampling import sample_segmentations
from tillhouse.llm.quality import filter_by_quality_score
from tillhouse.llm.queries import (
    MIN_QUALITY,
    SENTENCEPIECE_MODEL,
    fit_production_quality_model,
    load_corpus_table,
)
from tillhouse.llm.substring_dedup import without_repeats
from tillhouse.llm.tasks import materialize_and_clean_shuffle


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``labels``."""
    model = fit_production_quality_model(
        docs, load_corpus_table(spark, sf_dir, "labels")
    )
    return filter_by_quality_score(docs, model, MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of 35 or more words and drop documents this leaves empty."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` text."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings of each document, one per epoch."""
    return sample_segmentations(docs, SENTENCEPIECE_MODEL)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing out and reloading the result of each stage."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
