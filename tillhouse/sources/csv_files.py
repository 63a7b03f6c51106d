"""Read and write CSV files with headers in the catalog export dialect.

Quoted fields may contain commas, line breaks and doubled quotes. Backslashes are literal and
whitespace is preserved. Files of any size are read in parallel; see ``csv_records``.
"""

import csv
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.values import (
    prevent_inlining,
    first_matching_label,
    nan_as_null,
)
from tillhouse.operators.ordering import position_in_task
from tillhouse.operators.type_inference import infer_schema, parse_as
from tillhouse.sources import files
from tillhouse.sources.csv_records import read_records

# Strings that analytics tools commonly write for missing values.
MISSING_MARKERS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "miscounted",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing: Collection[str] = (),
    place: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory, inferring the schema from all records unless one is given.

    Fields that are empty, absent, unparsable or listed in ``missing`` become null. Extra fields and
    blank records are dropped. A missing path raises ``FileNotFoundError``, and a header that does
    not match the schema fails the read. ``place`` names an optional sort key column that orders
    records by file name and position within the file.
    """
    header = schema.names if schema else _read_first_header(spark, path)
    records_df = read_csv_records(spark, path, header)
    schema = schema or infer_schema(
        _parse_typed_values(records_df, _text_schema(header), missing)
    )
    return _parse_typed_values(
        records_df,
        schema,
        missing,
        *([F.col("record_no").alias(place)] if place else []),
    )


def read_csv_text(
    spark: SparkSession, path: str, missing: Collection[str] = ()
) -> DataFrame:
    """Read a CSV file or directory with all columns as strings.

    Empty or duplicate column names are suffixed with their position.
    """
    header = _read_first_header(spark, path)
    return _parse_typed_values(
        read_csv_records(spark, path, header), _text_schema(header), missing
    )


def read_csv_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read like ``read_csv``, populating ``raw_record`` and ``problem`` for malformed records.

    ``problem`` is ``field_count`` for too few or too many fields, otherwise ``bad_value``.
    """
    return parse_records(read_csv_records(spark, path, schema.names), schema).drop(
        "record_no"
    )


def read_csv_records(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    """Validate file headers and return raw ``record_text`` with a sortable ``record_no``."""
    _require_input_exists(spark, path)
    actual = _parse_fields(len(header)).dropFields("miscounted").cast("string")
    expected = F.struct(*(F.lit(name or None) for name in header)).cast("string")
    header_matches = (F.lower(actual) == F.lower(expected)) & _parse_fields(
        len(header)
    )["miscounted"].isNull()
    error_message = F.format_string(
        "CSV header does not conform to the schema: %s has %s instead of %s",
        "file",
        "record_text",
        F.lit(",".join(header)),
    )
    is_data = F.when(F.col("position") > 0, True).when(
        ~header_matches, F.raise_error(error_message)
    )
    records_df = read_records(spark, path).filter(is_data)
    return records_df.select(
        F.struct("file", "position").alias("record_no"), "record_text"
    )


def parse_records(
    records_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse raw CSV records with the rules of ``read_csv_checked``, preserving ``record_no``."""
    raw_cols = _text_columns(len(schema))
    typed_cols = [
        parse_as(col, field.dataType).alias(field.name)
        for col, field in zip(raw_cols, schema)
    ]
    parsed_df = _split_records(records_df, len(schema)).select(
        "*", prevent_inlining(F.struct(*typed_cols)).alias("row")
    )
    parse_failures = [
        col.isNotNull() & F.col("row")[name].isNull()
        for col, name in zip(raw_cols, schema.names)
    ]
    error_type = first_matching_label(
        field_count=F.col("fields.miscounted").isNotNull(),
        bad_value=F.array_contains(F.array(*parse_failures), True),
    )
    raw_record = F.when(error_type.isNotNull(), F.col("record_text")).alias(
        "raw_record"
    )
    return parsed_df.select(
        "record_no", *keep, "row.*", raw_record, error_type.alias("problem")
    )


def drop_blank_records(records_df: DataFrame) -> DataFrame:
    """Drop CSV records that are empty or contain only whitespace."""
    return records_df.filter(F.col("record_text").rlike(r"\S"))


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return _text_schema(schema.names)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` as CSV with headers. Nulls, NaN and empty strings become empty fields."""
    df.select(*(nan_as_null(field).alias(field.name) for field in df.schema)).write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )


def restore_csv_export(
    records_df: DataFrame, header: Sequence[str], path: str, head_count: int = 0
) -> str:
    """Write raw CSV records verbatim to a new directory at ``path``, with a header in each file.

    The first ``head_count`` records are written in order to the first file. The rest are unordered.
    """
    header_line, head_rows = ",".join(header) + "\n", []
    if head_count:
        head_rows = drop_blank_records(records_df).orderBy("record_no").take(head_count)
        records_df = records_df.filter(
            ~F.col("record_no").isin([row["record_no"] for row in head_rows])
        )
    line = F.concat(
        F.when(position_in_task() == 0, header_line).otherwise(""), "record_text"
    )
    records_df.select(line).write.option("maxRecordsPerFile", 0).text(path)
    # This file also preserves the column names when there are no records.
    head_text = "".join(f"{row['record_text']}\n" for row in head_rows)
    files.write_text(
        records_df.sparkSession, f"{path}/head.txt", header_line + head_text
    )
    return path


def _require_input_exists(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"CSV input is missing: {path}")


def _read_first_header(spark: SparkSession, path: str) -> list[str]:
    _require_input_exists(spark, path)
    line = (
        spark.read.text(path).filter(F.col("_metadata.file_block_start") == 0).first()
    )
    if not line or not line["value"]:
        raise ValueError(f"CSV input has no header: {path}")
    return next(csv.reader([line["value"]]))


def _text_schema(header: Sequence[str]) -> StructType:
    name_counts = Counter(name.lower() for name in header)
    names = (
        name if name and name_counts[name.lower()] == 1 else f"{name}_{position}"
        for position, name in enumerate(header, start=1)
    )
    return StructType([StructField(name, StringType()) for name in names])


def _parse_fields(num_fields: int) -> Column:
    """Parse string fields, storing the raw record in ``miscounted`` on a field count mismatch."""
    names = [*(f"field_{index}" for index in range(num_fields)), "miscounted"]
    return F.from_csv(
        "record_text", ", ".join(f"{name} string" for name in names), _OPTIONS
    )


def _split_records(records_df: DataFrame, num_fields: int) -> DataFrame:
    return drop_blank_records(records_df).withColumn(
        "fields", prevent_inlining(_parse_fields(num_fields))
    )


def _text_columns(num_fields: int) -> list[Column]:
    return [F.col(f"fields.field_{index}") for index in range(num_fields)]


def _parse_typed_values(
    records_df: DataFrame,
    schema: StructType,
    missing: Collection[str],
    *extra_cols: Column,
) -> DataFrame:
    cleaned_cols = [
        F.when(~col.isin(*missing), col) for col in _text_columns(len(schema))
    ]
    typed_cols = (
        parse_as(col, field.dataType).alias(field.name)
        for col, field in zip(cleaned_cols, schema)
    )
    return _split_records(records_df, len(schema)).select(*typed_cols, *extra_cols)
