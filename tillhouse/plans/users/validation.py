"""Sign-up request validation. The body must be a JSON object whose name and email are strings.

Empty strings are accepted, extra fields are ignored, and the email format is not validated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.payloads import json_type, parse_strict_json
from tillhouse.functions.values import prevent_inlining, first_matching_label
from tillhouse.operators.reshape import build_struct
from tillhouse.sources.tables import load_for_parsing

REQUIRED_FIELDS = ("name", "email")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each request and return its ``request_seq``, ``name``, ``email`` and ``errors``.

    ``errors`` holds one (field, error) struct per validation failure. Name and email are null for
    invalid requests.
    """
    parsed = requests.select(
        "request_seq", prevent_inlining(parse_strict_json("request_body")).alias("body")
    )
    field_cols = {
        name: F.try_variant_get("body", f"$.{name}", "variant")
        for name in REQUIRED_FIELDS
    }
    type_cols = {f"{name}_type": json_type(name) for name in ("body", *REQUIRED_FIELDS)}
    validated = (
        parsed.withColumns(field_cols)
        .withColumns(type_cols)
        .withColumn("errors", _errors())
    )

    is_valid = F.size("errors") == 0
    string_cols = (
        F.when(is_valid, F.col(name).cast("string")).alias(name)
        for name in REQUIRED_FIELDS
    )
    return validated.select("request_seq", *string_cols, "errors")


def explain_errors(requests: DataFrame) -> DataFrame:
    """Return one row of ``request_seq``, ``field`` and ``error`` per validation failure."""
    return validate_requests(requests).select("request_seq", F.inline("errors"))


def _errors() -> Column:
    body_type = F.col("body_type")
    errors = {
        "body": first_matching_label(
            not_json=body_type.isNull(), not_object=body_type != "object"
        )
    }
    for name in REQUIRED_FIELDS:
        field_type = F.col(f"{name}_type")
        error = first_matching_label(
            missing=field_type.isNull(),
            null_value=field_type == "null",
            not_string=field_type != "string",
        )
        errors[name] = F.when(body_type == "object", error)
    error_array = F.array(
        *(
            build_struct(field=F.lit(name), error=error)
            for name, error in errors.items()
        )
    )
    return prevent_inlining(
        F.filter(error_array, lambda entry: entry["error"].isNotNull())
    )


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sign-up request with its name, email and a ``valid`` flag."""
    validated = validate_requests(load_for_parsing(spark, data_dir, "signup_requests"))
    return validated.withColumn("valid", F.size("errors") == 0).drop("errors")


def signup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level validation errors of invalid sign-up requests."""
    return explain_errors(load_for_parsing(spark, data_dir, "signup_requests"))
