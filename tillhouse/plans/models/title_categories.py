"""Predict categories from titles, for the products that the category join would drop.

Each word votes for the categories in which it is overrepresented, weighted by the strength of the
association. The model is a distributed table of these votes, so it scales with the vocabulary and
is applied with a join. Only a bounded number of votes, for the most frequent words, are broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.values import words
from tillhouse.operators.joins import skew_join, filter_not_null
from tillhouse.plans.models.training import is_held_out, empty_result_or_raise
from tillhouse.session import shuffle_partitions
from tillhouse.sources.model_cards import write_model_card
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_tables, overwrite_table, read_table

PARAMETERS = {
    # Added to each word's document frequency to down-weight rare words.
    "smoothing": 2,
}

BROADCAST_VOTES = 1_000_000

_COUNTS_PER_BATCH = 100_000

_RESULT_SCHEMA = "asin string, category_id bigint, predicted_category_id bigint"


def train_voting_model(titles: DataFrame, model_dir: str) -> None:
    """Train on rows of ``title`` and ``category_id``, and save the priors and votes tables."""
    frequencies = titles.groupBy("category_id").agg(
        (F.count("*") / titles.count()).alias("prior")
    )
    priors = overwrite_table(frequencies, f"{model_dir}/priors")

    tokens = titles.select(F.explode(words("title")).alias("word"), "category_id")
    counts = skew_join(
        tokens.groupBy("word", "category_id").count(), priors, ["category_id"]
    )
    # After aggregation a word has one row per category, so frequent words do not skew the window.
    doc_frequency = F.sum("count").over(Window.partitionBy("word"))
    share = F.col("count") / (doc_frequency + PARAMETERS["smoothing"])
    votes = counts.select(
        "word", "category_id", (share * F.log(share / F.col("prior"))).alias("vote")
    )
    overwrite_table(votes.filter(F.col("vote") > 0), f"{model_dir}/votes")


def with_predicted_category(titles: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_category_id`` to rows with a unique ``asin`` and a ``title``.

    Titles with no known words fall back to the most frequent category.
    """
    spark = titles.sparkSession
    priors, votes = (
        read_table(spark, f"{model_dir}/{name}") for name in ("priors", "votes")
    )
    fallback_id = priors.orderBy(F.desc("prior"), "category_id").first()["category_id"]
    num_categories = priors.count()

    # Scale votes to integer millionths so that sums and ties do not depend on row order.
    scaled_vote = (
        (F.col("vote").cast("decimal(8, 6)") * 1_000_000).cast("int").alias("units")
    )
    vote_list = F.collect_list(F.struct("category_id", scaled_vote)).alias("ballot")
    word_votes = materialize(votes.groupBy("word").agg(vote_list))
    tokenized = materialize(titles.withColumn("_words", words("title")))
    tokens = tokenized.select("asin", F.explode("_words").alias("word"))

    word_counts = tokens.groupBy("word").count().join(word_votes, "word")
    by_join_cost = word_counts.orderBy(
        F.desc(F.col("count") * F.size("ballot")), "word"
    )
    common_votes = materialize(
        by_join_cost.limit(BROADCAST_VOTES // num_categories).select("word", "ballot")
    )
    rare_tokens = tokens.join(
        F.broadcast(common_votes.select("word")), "word", "left_anti"
    )
    rare_votes = (
        skew_join(rare_tokens, word_votes, ["word"], "left")
        .groupBy("asin")
        .agg(F.flatten(F.collect_list("ballot")).alias("_ballot"))
    )
    joined = tokenized.repartition(shuffle_partitions(spark), "asin").join(
        rare_votes, "asin", "left"
    )
    prediction = F.coalesce(
        _top_voted_category(common_votes, num_categories), F.lit(fallback_id)
    )
    return joined.select(*titles.columns, prediction.alias("predicted_category_id"))


def _top_voted_category(common_votes: DataFrame, categories: int) -> Column:
    """Return the top category, summing a row's ``_ballot`` and ``common_votes`` for ``_words``."""
    broadcast_votes = common_votes.sparkSession.sparkContext.broadcast(
        common_votes.toArrow()
    )
    batch_size = max(_COUNTS_PER_BATCH // categories, 1)

    def predict_batches(
        lookup: pa.Table, tokens: pa.Array, rare_votes: pa.Array
    ) -> Iterator[pa.Array]:
        word_votes = lookup["ballot"].combine_chunks()
        word_indices = pc.index_in(tokens.flatten(), lookup["word"].combine_chunks())
        offsets = np.append(0, list_lengths(tokens).cumsum())
        for start in range(0, len(tokens), batch_size):
            end = min(start + batch_size, len(tokens))
            rows = np.arange(end - start)
            votes = word_votes.take(word_indices[offsets[start] : offsets[end]])
            row_indices = rows.repeat(np.diff(offsets[start : end + 1])).repeat(
                list_lengths(votes)
            )
            row_indices = np.append(
                row_indices, rows.repeat(list_lengths(rare_votes[start:end]))
            )
            vote_fields = (
                votes.flatten().flatten(),
                rare_votes[start:end].flatten().flatten(),
            )
            category_ids, weights = map(pa.concat_arrays, zip(*vote_fields))
            if not len(category_ids):
                yield pa.nulls(len(rows), category_ids.type)
                continue
            labels = category_ids.unique().sort(null_placement="at_start")
            flat_indices = (
                row_indices * len(labels) + pc.index_in(category_ids, labels).to_numpy()
            )
            scores = np.bincount(
                flat_indices, weights.to_numpy(), len(rows) * len(labels)
            )
            # Add 1 so a category whose votes round to zero still outranks one with no votes.
            scores[flat_indices] += 1
            scores = scores.reshape(len(rows), -1)
            yield labels.take(pa.array(scores.argmax(axis=1), mask=~scores.any(axis=1)))

    def list_lengths(lists: pa.Array) -> np.ndarray:
        return lists.value_lengths().fill_null(0).to_numpy()

    @F.arrow_udf(
        common_votes.schema["ballot"].dataType.elementType["category_id"].dataType
    )
    def predict_category(tokens: pa.Array, rare_votes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(predict_batches(broadcast_votes.value, tokens, rare_votes))
        )

    return predict_category("_words", "_ballot")


def suggest_categories(
    products: DataFrame, categories: DataFrame, model_dir: str
) -> DataFrame:
    """Train and save the model, and predict categories for held-out and uncategorized products."""
    valid_ids = categories.select(F.col("id").alias("category_id"), "id").distinct()
    joined = skew_join(
        filter_not_null(products, "asin"), valid_ids, ["category_id"], "left"
    )
    listings = joined.groupBy("asin").agg(
        F.min("title").alias("title"), F.min("id").alias("category_id")
    )
    titles = materialize(filter_not_null(listings, "title"))

    is_train = F.col("category_id").isNotNull() & ~is_held_out()
    if titles.filter(is_train).isEmpty():
        return empty_result_or_raise(titles, _RESULT_SCHEMA, "categorized titles")
    train_voting_model(titles.filter(is_train), model_dir)
    scored = materialize(
        with_predicted_category(titles.filter(~is_train), model_dir).drop("title")
    )

    is_correct = (F.col("predicted_category_id") == F.col("category_id")).cast("int")
    metrics = scored.agg(
        F.count(is_correct).alias("rows"), F.avg(is_correct).alias("accuracy")
    )
    write_model_card(
        products.sparkSession, model_dir, PARAMETERS, metrics.first().asDict()
    )
    return scored


def title_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for the held-out and uncategorized products in the stored catalog."""
    tables = load_tables(spark, data_dir, "products", "categories")
    return suggest_categories(*tables, create_scratch_folder(spark, "model"))
