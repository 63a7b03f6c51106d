"""Expressions that decode message payloads and request bodies without raising on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.values import as_column, first_matching_label, null_as_false

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}
_FULL_DATE_PATTERN = r"\d{4}-\d\d-\d\d"


def try_decode_utf8(payload: Column | str) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return F.try_validate_utf8(as_column(payload).cast("string"))


def parse_strict_json(text: Column | str) -> Column:
    """Parse text as a variant, returning null unless it is exactly one strictly valid JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array and followed by its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "string") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(pair, "$[0]", "variant"))

    return F.transform(F.array(wrapped), unwrap)[0]


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type name, or SQL null if the value is absent.

    The type names are string, boolean, null, object, array and number.
    """
    variant_schema = F.schema_of_variant(value)
    return first_matching_label(
        string=variant_schema == "STRING",
        object=variant_schema.startswith("OBJECT"),
        null=variant_schema == "VOID",
        boolean=variant_schema == "BOOLEAN",
        array=variant_schema.startswith("ARRAY"),
        number=variant_schema.isNotNull(),
    )


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one strictly valid JSON object."""
    return null_as_false(text.rlike(r"^\s*\{") & parse_strict_json(text).isNotNull())


def parse_json_struct(text: Column, schema: StructType) -> Column:
    """Parse the top-level fields of a JSON object into a struct.

    Fields that are missing or do not match their type are null. If the text is not a single JSON
    object, every field is null.
    """
    # Fast path: if the only closing brace is the last character, there is no trailing content.
    # This skips the second parse for nearly all payloads.
    is_complete = (F.instr(text, "}") == F.length(text)) | is_json_object(text)
    return F.from_json(F.when(is_complete, text), schema, _STRICT_JSON_OPTIONS)


def lacks_date(text: Column, field_name: str) -> Column:
    """Return whether a JSON field is a string that does not start with a full date.

    Spark would fill in the missing date from the system clock.
    """
    # Only reparse payloads that appear to lack a date or whose Unicode escapes could hide that.
    is_candidate = text.rlike(
        rf'"{field_name}"\s*:\s*"(?!{_FULL_DATE_PATTERN})'
    ) | text.contains("\\u")
    raw_value = F.from_json(text, f"`{field_name}` variant", _STRICT_JSON_OPTIONS)[
        field_name
    ]
    return null_as_false(
        is_candidate & F.to_json(raw_value).rlike(rf'^"(?!{_FULL_DATE_PATTERN})')
    )
