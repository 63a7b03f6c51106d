"""Corpus operators exposed as subcommands of ``python -m tillhouse.llm``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.llm import (
    decontamination,
    jaccard_join,
    language_id,
    piece_sampling,
    quality,
    substring_dedup,
    token_counts,
    token_files,
    url_filter,
    vector_search,
)
from tillhouse.llm.model_files import load_model, save_model


def train_language_model(
    documents: DataFrame, model: str, sample_per_language: int = 2000
) -> None:
    """Train a language identification model on the ``text`` and ``lang`` columns and save it."""
    fitted_model = language_id.fit_language_model(
        documents, sample_per_language=sample_per_language
    )
    save_model(documents.sparkSession, fitted_model, model)


def tag_languages(documents: DataFrame, model: str) -> DataFrame:
    """Identify the language of each document using a saved model."""
    language_model = load_model(
        documents.sparkSession, language_id.LanguageModel, model
    )
    return language_id.identify_languages(documents, language_model)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    model: str,
    metadata_columns: Sequence[str] = (),
) -> None:
    """Train a model on labelled documents to predict ``quality`` and save it."""
    fitted_model = quality.fit_quality_model(documents, labels, metadata_columns)
    save_model(documents.sparkSession, fitted_model, model)


def filter_by_quality(
    documents: DataFrame, model: str, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that a saved quality model scores at ``min_score`` or above."""
    quality_model = load_model(documents.sparkSession, quality.QualityModel, model)
    return quality.filter_by_quality_score(documents, quality_model, min_score)


JOBS = (
    url_filter.judge_urls,
    url_filter.drop_blocked,
    train_language_model,
    tag_languages,
    train_quality_model,
    filter_by_quality,
    jaccard_join.link_similar,
    jaccard_join.similar_pairs,
    jaccard_join.drop_near_duplicates,
    substring_dedup.remove_repeats,
    substring_dedup.without_repeats,
    decontamination.find_contamination,
    decontamination.drop_contaminated,
    decontamination.cut_benchmark_spans,
    vector_search.write_approximation_file,
    vector_search.search_top_k,
    token_counts.count_tokens,
    piece_sampling.sample_segmentations,
    piece_sampling.decode_pieces,
    token_files.write_token_files,
    token_files.read_token_files,
)
