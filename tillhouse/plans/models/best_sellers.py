"""Predict the probability that a product has the best-seller badge."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import positive_or_null
from tillhouse.operators.joins import filter_not_null
from tillhouse.plans.models import training
from tillhouse.sources.model_cards import write_model_card
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_table

_RESULT_SCHEMA = "asin string, label boolean, probability double"


def _feature_aggregates() -> dict[str, Column]:
    """Return the model features as per-product aggregate expressions."""
    stars = F.max(F.when(F.col("stars") <= 5, positive_or_null("stars")))
    price = F.min(positive_or_null("price"))
    log_units = training.log_count(F.max("boughtinlastmonth"))
    return {
        "stars_above_four": stars - 4,
        "is_rated": stars.isNotNull(),
        "log_reviews": training.log_count(F.max("reviews")),
        "log_price": F.log1p(price),
        "is_priced": price.isNotNull(),
        "is_discounted": F.max(positive_or_null("listprice")) > price,
        "log_units": log_units,
        "is_selling": log_units > 0,
    }


def predict_best_sellers(products: DataFrame, model_dir: str) -> DataFrame:
    """Train and save the model, and return the held-out products with label and probability."""
    features = _feature_aggregates()
    by_product = filter_not_null(products, "asin", "isbestseller").groupBy("asin")
    examples = materialize(
        by_product.agg(
            F.bool_or("isbestseller").alias("label"),
            training.feature_vector(features).alias("features"),
        )
    )
    train_df = examples.filter(~training.is_held_out())
    if train_df.isEmpty():
        return training.empty_result_or_raise(
            examples, _RESULT_SCHEMA, "products with a known badge"
        )
    training.fit_classifier(train_df, model_dir)

    test_df = examples.filter(training.is_held_out())
    scored = materialize(training.with_probability(test_df, model_dir))
    parameters = {**training.CLASSIFIER_PARAMETERS, "inputs": list(features)}
    write_model_card(
        products.sparkSession,
        model_dir,
        parameters,
        training.evaluate_classifier(scored),
    )
    return scored


def best_seller_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict best-seller probabilities for the held-out products in the stored catalog."""
    return predict_best_sellers(
        load_table(spark, data_dir, "products"), create_scratch_folder(spark, "model")
    )
