"""Column expressions for null handling, data cleaning and normalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_as_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null, so all missing values are null."""
    column = named(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(column), column)
    return column


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, returning null for NaN and infinite values."""
    number = as_column(value).cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(number) < float("inf"), number)


def positive_or_null(value: Column | str) -> Column:
    """Cast to double, returning null unless the value is finite and positive."""
    number = as_column(value).cast("double")
    return F.when((number > 0) & (number < float("inf")), number)


def clamp_non_negative(value: Column | str) -> Column:
    """Replace null and negative values with zero."""
    return F.greatest(as_column(value), F.lit(0))


def null_as_false(condition: Column | str) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(as_column(condition), F.lit(False))


def is_null_or_empty(value: Column | str) -> Column:
    """Return whether a string or binary value is null or empty. Whitespace is not empty."""
    return ~null_as_false(F.octet_length(value) > 0)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def words(text: Column | str) -> Column:
    """Split text into distinct, lowercase ASCII alphanumeric tokens."""
    return F.array_distinct(
        F.regexp_extract_all(ascii_lower(text), F.lit("[a-z0-9]+"), 0)
    )


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def fingerprint(*columns: Column) -> Column:
    """Return a 128-bit hash of the columns, wide enough to use as a surrogate key."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    inputs = [*columns, *(column.isNull() for column in columns)]
    return F.struct(
        F.xxhash64(F.lit(1), *inputs).alias("high"),
        F.xxhash64(F.lit(2), *inputs).alias("low"),
    )


def floor_div(value: Column, divisor: int) -> Column:
    """Compute integer floor division, exact over the full bigint range."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def prevent_inlining(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Catalyst inlines an ordinary projection into every filter that references it, but never inlines
    a generator. Exploding a single-element array preserves the row count.
    """
    return F.explode(F.array(expression))
