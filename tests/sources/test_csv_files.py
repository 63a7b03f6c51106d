import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, timestamp_at, settings, table
from tillhouse.schemas import CATEGORIES_SCHEMA, CSV_RECORDS_SCHEMA
from tillhouse.sources import csv_files, csv_records

# Synthetic records, several of them deliberately malformed.
RECORDS = [
    '1,"Case 24"", big"',
    '2,"two\nlines"',
    "3, a\\",
    "4,NA",
    '5,""',
    "",
    "  ",
    "$6,x",
    "7",
    "8,x,y",
]
EXPECTED_ROWS = [
    (1, 'Case 24", big', None, None),
    (2, "two\nlines", None, None),
    (3, " a\\", None, None),
    (4, "NA", None, None),
    (5, None, None, None),
    (None, "x", "$6,x", "bad_value"),
    (7, None, "7", "field_count"),
    (8, "x", "8,x,y", "field_count"),
]


def write_csv_file(folder, *lines, line_end="\n") -> str:
    (folder / "export.csv").write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    return str(folder / "export.csv")


def test_malformed_records_keep_raw_text_and_error_reason(spark, tmp_path):
    path = write_csv_file(tmp_path, "id,category_name", *RECORDS)
    checked_df = csv_files.read_csv_checked(spark, path, CATEGORIES_SCHEMA)
    assert_same_rows(checked_df, EXPECTED_ROWS)
    assert_same_rows(checked_df.select("problem"), [row[3:] for row in EXPECTED_ROWS])


@pytest.fixture(params=["whole", "split"])
def reading(request, spark, monkeypatch):
    """Parametrize the read mode: whole-file (small files) or 300-byte splits (large files)."""
    if request.param == "split":
        monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 0)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        yield request.param


def test_records_spanning_input_splits_are_read_intact(spark, tmp_path, reading):
    long_value = "line\n" * 200
    path = write_csv_file(
        tmp_path, "id,category_name", *RECORDS * 10, f'9,"{long_value}"'
    )
    checked_df = csv_files.read_csv_checked(spark, path, CATEGORIES_SCHEMA)
    assert_same_rows(checked_df, [*EXPECTED_ROWS * 10, (9, long_value, None, None)])
    num_partitions = checked_df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions > 2 if reading == "split" else num_partitions == 1


def test_unbalanced_quotes_do_not_merge_records_in_either_read_mode(
    spark, tmp_path, reading, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 4)
    ambiguous_records = ['",\n",x'] * 3
    at_line_limit = '7,"a\n""b""\n\nc"'
    over_line_limit = ['8,"a', "b", "c", "d", 'e"']
    records = [
        '1,24" wide',
        "2,b",
        '3,"never closed',
        "4,d",
        '5,"two\nlines"',
        "6,bare\rreturn",
    ]
    records += [
        *ambiguous_records,
        at_line_limit,
        *over_line_limit,
        '"a\nb","c\nd"',
        '9,stray"',
    ]
    path = write_csv_file(tmp_path, "\ufeffid,category_name", *records)
    result = csv_files.read_csv_records(spark, path, CATEGORIES_SCHEMA.names)
    result = csv_files.drop_blank_records(result).orderBy("record_no").collect()
    assert [row.record_text for row in result] == records


def test_only_standard_decimal_literals_parse_as_numbers(spark, tmp_path):
    schema = StructType.fromDDL("price double")
    invalid = ["12D", "4F", "0x1p3", "1_0"]
    valid = ["12", "-.5", "1e3"]
    expected = [(None, text, "bad_value") for text in invalid] + [
        (float(x), None, None) for x in valid
    ]
    path = write_csv_file(tmp_path, "price", *invalid, *valid)
    assert_same_rows(csv_files.read_csv_checked(spark, path, schema), expected)
    records_df = table(spark, enumerate(invalid + valid), CSV_RECORDS_SCHEMA)
    assert_same_rows(
        csv_files.parse_records(records_df, schema).drop("record_no"), expected
    )


def test_handles_empty_duplicate_and_special_character_headers(spark, tmp_path):
    df = csv_files.read_csv(spark, write_csv_file(tmp_path, 'a,A,,"x.y, z"', "1,2,3,4"))
    assert df.columns == ["a_1", "A_2", "_3", "x.y, z"]
    assert_same_rows(df, [(1, 2, 3, 4)])


def test_parse_records_matches_file_parsing(spark):
    records_df = table(spark, enumerate(RECORDS), CSV_RECORDS_SCHEMA)
    assert_same_rows(
        csv_files.parse_records(records_df, CATEGORIES_SCHEMA).drop("record_no"),
        EXPECTED_ROWS,
    )


def test_handles_crlf_line_endings(spark, tmp_path, reading):
    path = write_csv_file(
        tmp_path, "id,category_name", "1,a", '2,"b,\r\nc"', line_end="\r\n"
    )
    assert_same_rows(
        csv_files.read_csv(spark, path, CATEGORIES_SCHEMA), [(1, "a"), (2, "b,\r\nc")]
    )


def test_every_restored_file_has_header(spark, tmp_path):
    records_df = table(spark, enumerate(RECORDS), CSV_RECORDS_SCHEMA).repartition(3)
    path = csv_files.restore_csv_export(
        records_df, CATEGORIES_SCHEMA.names, str(tmp_path / "restored")
    )
    restored_df = csv_files.read_csv(spark, path, CATEGORIES_SCHEMA)
    assert_same_rows(restored_df, [row[:2] for row in EXPECTED_ROWS])
    assert restored_df.count() == len(EXPECTED_ROWS)


def test_types_are_inferred_from_every_value(spark, tmp_path):
    path = write_csv_file(
        tmp_path,
        "whole,huge,real,flag,text,blank",
        "1,1,1,TRUE,1,",
        f"-2,{2**63},.5e3,false,N/A,",
    )
    inferred_df = csv_files.read_csv(spark, path)
    expected_types = ["bigint", "double", "double", "boolean", "string", "string"]
    assert [dtype for _, dtype in inferred_df.dtypes] == expected_types
    lenient_df = csv_files.read_csv(spark, path, missing=csv_files.MISSING_MARKERS)
    assert_same_rows(lenient_df.select("text"), [(1,), (None,)])


def test_header_only_file_returns_empty_dataframe(spark, tmp_path):
    empty_df = csv_files.read_csv(spark, write_csv_file(tmp_path, "id,category_name"))
    assert (empty_df.columns, empty_df.count()) == (["id", "category_name"], 0)


def test_missing_file_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        csv_files.read_csv(spark, str(tmp_path / "absent.csv"), CATEGORIES_SCHEMA)


def test_reordered_columns_are_rejected(spark, tmp_path):
    reordered_df = csv_files.read_csv(
        spark, write_csv_file(tmp_path, "category_name,id", "a,1"), CATEGORIES_SCHEMA
    )
    with pytest.raises(Exception, match="header does not conform"):
        reordered_df.collect()


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [" a ", "a\rb", "a\r\nb", "\n", "a\\", '\\"', '"', "#x", "\t", "é😀", "NA"]
    preserved_rows = [(text, 0.1 + 0.2, timestamp_at(microseconds=1)) for text in texts]
    df = table(
        spark,
        [*preserved_rows, ("", math.nan, None)],
        "text string, number double, time timestamp",
    )
    for _ in range(2):
        csv_files.write_csv(df, str(tmp_path / "out"))
    result_df = csv_files.read_csv(spark, str(tmp_path / "out"), df.schema)
    assert_same_rows(result_df, [*preserved_rows, (None, None, None)])
