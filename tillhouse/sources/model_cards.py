"""Model cards: training parameters and evaluation metrics stored alongside a model."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.sources import files


def write_model_card(
    spark: SparkSession,
    model_dir: str,
    parameters: Mapping[str, Any],
    scores: Mapping[str, Any],
) -> None:
    """Write the model's parameters and scores to ``card.json`` in ``model_dir``."""
    card = json.dumps(
        {"parameters": parameters, "scores": scores}, indent=2, default=str
    )
    files.write_text(spark, f"{model_dir}/card.json", card)


def read_model_card(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    """Read the ``parameters`` and ``scores`` of the model in ``model_dir``."""
    return json.loads(files.read_text(spark, f"{model_dir}/card.json"))
