"""Shared training utilities: the product holdout split and a classifier on numeric features."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import clamp_non_negative, finite_or_null
from tillhouse.operators.reshape import create_empty_df

# A small ridge penalty keeps the coefficients finite when a small training set is separable.
CLASSIFIER_PARAMETERS = {"regParam": 0.003, "maxIter": 50, "tol": 1e-4}


def is_held_out() -> Column:
    """Return whether a product is in the holdout set, meaning its ASIN ends in a digit."""
    return F.col("asin").rlike(r"[0-9]\z")


def log_count(value: Column | str) -> Column:
    """Return ln(1 + x), treating missing and negative values as zero."""
    return F.log1p(clamp_non_negative(finite_or_null(value)))


def feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble the features into a vector, filling missing values with zero."""
    return array_to_vector(
        F.array(*(F.zeroifnull(finite_or_null(value)) for value in features.values()))
    )


def empty_result_or_raise(
    scoring_df: DataFrame, schema: str, data_description: str
) -> DataFrame:
    """Handle an empty training set: return no rows if ``scoring_df`` is empty, otherwise raise."""
    if not scoring_df.isEmpty():
        raise ValueError(f"there are no {data_description} to train on")
    return create_empty_df(scoring_df.sparkSession, schema)


def fit_classifier(train_df: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression to ``features`` and a boolean ``label``, and save it."""
    labelled = train_df.select("features", F.col("label").cast("double"))
    model = LogisticRegression(family="binomial", **CLASSIFIER_PARAMETERS).fit(labelled)
    model.write().overwrite().save(f"{model_dir}/model")


def with_probability(df: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``features`` with the positive-class ``probability`` from the saved classifier."""
    scored = LogisticRegressionModel.load(f"{model_dir}/model").transform(df)
    probability = vector_to_array("probability")[1].alias("probability")
    return scored.select(*df.drop("features").columns, probability)


def evaluate_classifier(scored: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC and calibration metrics (mean ``probability`` and actual positive rate)."""
    labelled = scored.select("probability", F.col("label").cast("double"))
    metrics = labelled.agg(
        F.count("*").alias("rows"),
        F.avg("label").alias("true_share"),
        F.avg("probability").alias("mean_probability"),
    ).first()
    has_both_labels = metrics["true_share"] not in (None, 0.0, 1.0)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return {
        **metrics.asDict(),
        "roc_area": evaluator.evaluate(labelled) if has_both_labels else None,
    }
