"""Type inference for string columns, based on a full scan of their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.functions.values import first_matching_label, named
from tillhouse.operators.reshape import aggregate_per_column

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"
_PATTERNS_BY_TYPE = {
    IntegralType: _INTEGER_PATTERN,
    FractionalType: rf"{_DECIMAL_PATTERN}|\A(-?Infinity|NaN)\z",
    BooleanType: _BOOLEAN_PATTERN,
}

SPARK_TYPES = {
    "integer": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}


def parse_as(column: Column, data_type: DataType) -> Column:
    """Cast strings to ``data_type``, or null if invalid. Rejects numbers such as 12D or 0x1p3."""
    for type_class, pattern in _PATTERNS_BY_TYPE.items():
        if isinstance(data_type, type_class):
            return F.when(column.rlike(pattern), column.try_cast(data_type))
    return column.try_cast(data_type)


def infer_types(texts: DataFrame) -> DataFrame:
    """Return one row per column with its non-null count and the first type that fits every value.

    Types are tried in order: integer (64-bit), double, boolean and string. A column with no
    non-null values is inferred as string.
    """

    def build_aggregates(field: StructField) -> dict[str, Column]:
        column = named(field.name)
        as_bigint = parse_as(column, LongType())
        inferred_type = first_matching_label(
            integer=(F.count(column) > 0) & (F.count(as_bigint) == F.count(column)),
            double=F.every(column.rlike(_DECIMAL_PATTERN)),
            boolean=F.every(column.rlike(_BOOLEAN_PATTERN)),
            string=F.lit(True),
        )
        return {
            "position": F.lit(texts.columns.index(field.name) + 1),
            "inferred_type": inferred_type,
            "value_count": F.count(column),
        }

    return aggregate_per_column(texts, texts.schema.fields, build_aggregates)


def infer_schema(texts: DataFrame) -> StructType:
    """Build a schema from the result of ``infer_types``."""
    types = dict(infer_types(texts).select("column_name", "inferred_type").collect())
    return StructType(
        [StructField(name, SPARK_TYPES[types[name]]) for name in texts.columns]
    )
