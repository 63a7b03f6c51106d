"""Run each corpus operator with its production settings on a directory of the standard tables."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.jaccard_join import link_similar
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.piece_sampling import sample_segmentations
from tillhouse.llm.quality import QualityModel, fit_quality_model, score_quality
from tillhouse.llm.substring_dedup import remove_repeats
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.url_filter import ALLOW, BLOCK, judge_urls
from tillhouse.llm.vector_search import search_top_k, write_approximation_file
from tillhouse.operators.reshape import build_struct
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import repartition_small_file

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 4096
MIN_QUALITY = 0.3

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_production_quality_model(
    documents: DataFrame, labels: DataFrame
) -> QualityModel:
    """Train the quality model, holding out 20% of the labels for testing."""
    return fit_quality_model(documents, labels.filter(~_in_fold(0, 5)), ["n_chars"])


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, then read back and checksum each document."""
    path = f"{create_scratch_folder(spark, 'tokens')}/shards"
    documents = load_corpus_table(spark, data_dir, "documents")
    write_token_files(documents, path, WORD_TOKENIZER, EOS_TOKEN_ID)
    tokenized = read_token_files(spark, path, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 13-grams and summarise the matching items."""
    benchmark = load_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_load_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    held_out = _in_fold(2, 4)
    model = fit_language_model(
        load_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    return identify_languages(_load_documents(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        "score",
        "rejected",
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, each with a round-trip check."""
    return sample_segmentations(_load_documents(spark, data_dir), SENTENCEPIECE_MODEL)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by fixed-point inner product."""

    def to_fixed_point(value: Column) -> Column:
        return F.when(F.abs(value) < math.inf, F.floor(256 * value.cast("double")))

    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("embedding")
    )
    index_path = f"{create_scratch_folder(spark, 'vectors')}/blocks"
    write_approximation_file(vectors, index_path)
    return search_top_k(index_path, vectors.filter(F.col("vec_id") % 50 == 0), 5)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicate 35-grams and hash the remaining text."""
    normalized_text = F.regexp_replace(
        F.coalesce("kept_text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    return remove_repeats(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(_load_documents(spark, data_dir), SENTENCEPIECE_MODEL)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl's URL rules and return each page's allow/block verdict and matching rule."""
    rule_structs = (
        build_struct(host=F.lit(host), path=F.lit(path), verdict=F.lit(verdict))
        for host, path, verdict in URL_RULES
    )
    rules = spark.tvf.inline(F.array(*rule_structs))
    return judge_urls(load_corpus_table(spark, data_dir, "pages"), rules)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a 5-gram Jaccard threshold of 0.8."""
    return link_similar(_load_documents(spark, data_dir)).drop("class_size")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label, holding out 20% from training."""
    documents = _load_documents(spark, data_dir)
    model = fit_production_quality_model(
        documents, load_corpus_table(spark, data_dir, "labels")
    )
    return score_quality(documents, model).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = load_corpus_table(spark, data_dir, "documents")
    return repartition_small_file(documents, f"{data_dir}/documents.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold
