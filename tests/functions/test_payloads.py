from tests.support import assert_same_rows, table
from tillhouse.functions.payloads import json_type, parse_strict_json, try_decode_utf8

# Synthetic payloads and their expected JSON types. Most are intentionally malformed.
JSON_TYPES = {
    '{"a": {"b": 1}}': "object",
    " [1, 2]\n": "array",
    '"7"': "string",
    "7": "number",
    "-1.5e400": "number",
    "1" * 50: "number",
    "true": "boolean",
    "null": "null",
    "": None,
    "1, 2": None,
    "{} {}": None,
    "{}]": None,
    "{}, 0]": None,
    '{"a": 1,}': None,
    '{"a": NaN}': None,
    '{"a": 01}': None,
    "{'a': 1}": None,
    "{a: 1}": None,
    '{"a": 1} // note': None,
    '{"a": "raw\nbreak"}': None,
    None: None,
}


def test_parse_strict_json_accepts_only_a_single_valid_value(spark):
    payloads_df = table(spark, zip(JSON_TYPES), "body string")
    assert_same_rows(
        payloads_df.select("body", json_type(parse_strict_json("body"))),
        JSON_TYPES.items(),
    )


def test_invalid_utf8_decodes_to_null(spark):
    payloads_df = table(
        spark, [("é".encode(),), (b"",), (b"\xc3",), (None,)], "value binary"
    )
    assert_same_rows(
        payloads_df.select(try_decode_utf8("value")), [("é",), ("",), (None,), (None,)]
    )
