"""Predict prices from title and category, to impute missing prices and detect outliers."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import positive_or_null, words
from tillhouse.operators.joins import filter_not_null
from tillhouse.plans.models.training import is_held_out, empty_result_or_raise
from tillhouse.sources.model_cards import write_model_card
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_table

PARAMETERS = {
    # Terms are hashed into this many features, so the model does not grow with the vocabulary.
    "inputs": 2**16,
    # The category term is repeated this many times, so it is regularized less than a title word.
    "category_weight": 5,
    # Ridge penalty, as the number of products at which a word's coefficient is shrunk by half.
    "penalty": 20,
    "iterations": 30,
}

# Clamp log prices to this magnitude so exp() does not underflow or overflow.
_LOG_PRICE_LIMIT = 700.0

_RESULT_SCHEMA = "asin string, price double, predicted_price double"


def predict_prices(products: DataFrame, model_dir: str) -> DataFrame:
    """Fit and save a ridge regression of log price; apply it to held-out and unpriced products."""
    category_term = F.concat_ws(":", F.lit("category"), F.min("category_id"), F.lit(""))
    terms = F.concat(
        words(F.coalesce(F.min("title"), F.lit(""))),
        F.array_repeat(category_term, PARAMETERS["category_weight"]),
    )
    by_product = filter_not_null(products, "asin").groupBy("asin")
    tokenized = materialize(
        by_product.agg(
            F.min(positive_or_null("price")).alias("price"), terms.alias("terms")
        )
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=PARAMETERS["inputs"]
    )
    # Drop the per-feature metadata so it is not serialized into every query plan and task.
    examples = hashing_tf.transform(tokenized).withMetadata("features", {})

    is_train = F.col("price").isNotNull() & ~is_held_out()
    train_df = examples.filter(is_train).select(
        "features", F.log("price").alias("label")
    )
    train_count = train_df.count()
    if not train_count:
        return empty_result_or_raise(examples, _RESULT_SCHEMA, "priced products")
    regression = LinearRegression(
        solver="l-bfgs",
        standardization=False,
        regParam=PARAMETERS["penalty"] / train_count,
        maxIter=PARAMETERS["iterations"],
    )
    regression.fit(train_df).write().overwrite().save(f"{model_dir}/model")

    log_predictions = LinearRegressionModel.load(f"{model_dir}/model").transform(
        examples.filter(~is_train)
    )
    log_price = F.greatest(
        F.least("prediction", F.lit(_LOG_PRICE_LIMIT)), F.lit(-_LOG_PRICE_LIMIT)
    )
    scored = materialize(
        log_predictions.select(
            "asin", "price", F.exp(log_price).alias("predicted_price")
        )
    )

    log_error = F.log("predicted_price") - F.log("price")
    metrics = scored.agg(
        F.count(log_error).alias("rows"),
        F.sqrt(F.avg(log_error * log_error)).alias("log_rmse"),
    )
    write_model_card(
        products.sparkSession, model_dir, PARAMETERS, metrics.first().asDict()
    )
    return scored


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for the held-out and unpriced products in the stored catalog."""
    return predict_prices(
        load_table(spark, data_dir, "products"), create_scratch_folder(spark, "model")
    )
