"""Save and load trained classifiers for reuse across corpora."""

import io
from dataclasses import asdict
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from tillhouse.llm.language_id import LanguageModel
from tillhouse.llm.quality import QualityModel
from tillhouse.sources import files

Model = TypeVar("Model", LanguageModel, QualityModel)

# Model fields that hold lists of strings rather than numeric arrays.
_STRING_LIST_FIELDS = ("languages", "metadata_columns")


def save_model(
    spark: SparkSession, model: LanguageModel | QualityModel, path: str
) -> None:
    """Write the model as a single ``.npz`` file to any file system that Spark can access."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **asdict(model))
    files.write_bytes(spark, path, buffer.getvalue())


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model of the given class. The file contains only arrays, so no code is executed."""
    with np.load(io.BytesIO(files.read_bytes(spark, path))) as archive:
        fields = dict(archive)
    list_fields = {
        name: fields[name].tolist() for name in fields if name in _STRING_LIST_FIELDS
    }
    return model_class(**(fields | list_fields))
