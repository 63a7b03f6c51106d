import shutil
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, crash_in, append_stream_file, table
from tillhouse.sources import files
from tillhouse.sources.batch_table import BatchTable
from tillhouse.sources.tables import (
    FileTable,
    list_superseded,
    open_table,
    overwrite_partitions,
    overwrite_table,
    read_table,
    stream_table,
)
from tillhouse.streaming.running import for_each_batch

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json"])
def test_overwrite_table_replaces_all_rows(spark, tmp_path, table_format):
    path = str(tmp_path / "table")
    overwrite_table(
        table(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA),
        path,
        ["key"],
        table_format,
    )
    result_df = overwrite_table(
        table(spark, [("b", 3), (None, 4)], KEY_VALUE_SCHEMA),
        path,
        ["key"],
        table_format,
    )
    assert_same_rows(result_df, [("b", 3), (None, 4)])


def test_overwrite_partitions_preserves_other_partitions(spark, tmp_path):
    old_df = table(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA)
    new_df = table(spark, [("b", 3)], KEY_VALUE_SCHEMA)
    for df in (old_df, new_df):
        overwrite_partitions(df, str(tmp_path), ["key"])
    assert_same_rows(
        read_table(spark, str(tmp_path), old_df.schema), [("a", 1), ("b", 3)]
    )


def test_insert_missing_skips_existing_keys(spark, tmp_path):
    initial_df = table(spark, [("a", 1), (None, 2)], KEY_VALUE_SCHEMA)
    file_table = FileTable(spark, str(tmp_path / "table"), initial_df.schema, ["key"])
    assert file_table.read().count() == 0
    file_table.insert_missing(initial_df)
    file_table.insert_missing(
        table(spark, [("a", 9), (None, 9), ("", 3)], KEY_VALUE_SCHEMA)
    )
    assert_same_rows(file_table.read(), [("a", 1), (None, 2), ("", 3)])


def test_insert_missing_rejects_tables_whose_readers_would_ignore_new_files(
    spark, tmp_path
):
    df = table(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    overwrite_table(df, str(tmp_path / "partitioned"), ["key"])
    BatchTable(spark, str(tmp_path / "batches")).append(df, 0)
    for name in ("partitioned", "batches"):
        with pytest.raises(ValueError, match="unseen"):
            FileTable(spark, str(tmp_path / name), df.schema, ["key"]).insert_missing(
                df
            )


def test_append_is_idempotent_and_rejects_older_batch_ids(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id in (9, 10, 10):
        batch_table.append(table(spark, [("a", batch_id)], KEY_VALUE_SCHEMA), batch_id)
    assert_same_rows(read_table(spark, str(tmp_path)), [("a", 9), ("a", 10)])
    with pytest.raises(ValueError, match="another checkpoint"):
        batch_table.append(batch_table.read(), 0)


def test_failed_write_or_verification_leaves_table_unchanged(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    batch_table.append(table(spark, [("a", 1)], KEY_VALUE_SCHEMA), 0)

    def fail_verification(old_df, new_df):
        raise RuntimeError(f"{old_df.count()} rows became {new_df.count()}")

    with pytest.raises(RuntimeError, match="1 rows became 2"):
        batch_table.rewrite(lambda df: df.union(df), verify=fail_verification)
    with pytest.raises(Exception, match="lost"):
        batch_table.append(
            batch_table.read().withColumn("value", F.raise_error("lost").cast("int")), 1
        )
    assert_same_rows(batch_table.read(), [("a", 1)])


def test_rewrite_preserves_concurrently_appended_batch(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    batch_table.append(table(spark, [("a", 1)], KEY_VALUE_SCHEMA), 0)

    def negate_while_appending(df):
        batch_table.append(table(spark, [("b", 2)], KEY_VALUE_SCHEMA), 1)
        return df.withColumn("value", -F.col("value"))

    batch_table.rewrite(negate_while_appending)
    assert_same_rows(batch_table.read(), [("a", -1), ("b", 2)])


def test_table_is_complete_without_superseded_paths(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    for batch_id in range(4):
        batch_table.append(table(spark, [("a", 1)], KEY_VALUE_SCHEMA), batch_id)
        batch_table.fold(lambda df: df.distinct(), every=3)

    superseded = {
        Path(path).name
        for path in list_superseded(spark, batch_table.path).splitlines()
    }
    assert len(superseded) == 3
    shutil.copytree(
        batch_table.path, tmp_path / "copy", ignore=shutil.ignore_patterns(*superseded)
    )
    assert_same_rows(read_table(spark, str(tmp_path / "copy")), [("a", 1), ("a", 1)])


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_appending_batch_to_plain_table_preserves_existing_rows(
    spark, tmp_path, table_format
):
    df = overwrite_table(
        table(spark, [("a", 1)], KEY_VALUE_SCHEMA), str(tmp_path), (), table_format
    )
    open_table(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(df, 0)
    assert_same_rows(read_table(spark, str(tmp_path)), [("a", 1)] * 2)


def test_append_rejects_table_with_incompatible_metadata_log(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="another kind of table"):
        BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
            table(spark, [("a", 1)], KEY_VALUE_SCHEMA), 0
        )


def test_delta_append_sets_txn_version_for_idempotent_writes(spark):
    mock_df = MagicMock()
    open_table(spark, "lake/silver", KEY_VALUE_SCHEMA, "delta").append(mock_df, 7)
    assert mock_df.write.save.call_args.args == ("lake/silver", "delta", "append")
    assert mock_df.write.save.call_args.kwargs["txnVersion"] == 7


def test_compaction_does_not_rewrite_older_data(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    rewritten_values = []
    batch_table.add(table(spark, [("history", -1)], KEY_VALUE_SCHEMA))

    def record_compaction(df):
        rewritten_values.append(sorted(row.value for row in df.collect()))
        return df

    for batch_id in range(6):
        batch_table.append(table(spark, [("a", batch_id)], KEY_VALUE_SCHEMA), batch_id)
        batch_table.fold(record_compaction, every=2)
    assert rewritten_values == [[0, 1], [0, 1, 2, 3], [4, 5]]
    assert_same_rows(batch_table.read().select("value"), zip(range(-1, 6)))


def test_task_failure_during_overwrite_preserves_old_table(spark, tmp_path):
    path = str(tmp_path / "gold")
    overwrite_table(spark.range(3), path)
    failing_df = spark.range(40, numPartitions=4).selectExpr(
        "if(id < 39, id, raise_error('lost')) id"
    )
    with pytest.raises(Exception, match="lost"):
        overwrite_table(failing_df, path)
    assert_same_rows(spark.read.parquet(path), zip(range(3)))


@pytest.mark.parametrize(("renames", "survivor"), [(0, "old"), (1, "old"), (2, "new")])
def test_overwrite_is_atomic_on_crash_at_any_rename(spark, tmp_path, renames, survivor):
    path = str(tmp_path / "gold")
    overwrite_table(table(spark, [("old", 1)], KEY_VALUE_SCHEMA), path)
    with crash_in(files, "reveal", after_calls=renames):
        overwrite_table(table(spark, [("new", 1)], KEY_VALUE_SCHEMA), path)
    assert_same_rows(read_table(spark, path), [(survivor, 1)])
    assert_same_rows(overwrite_table(table(spark, [], KEY_VALUE_SCHEMA), path), [])
    assert len(list_superseded(spark, path).splitlines()) == 1 + (survivor == "new")


def test_file_backlog_is_streamed_in_bounded_batches(spark, tmp_path):
    schema = table(spark, [], KEY_VALUE_SCHEMA).schema
    batch_sizes = []
    for value in range(3):
        append_stream_file(tmp_path / "inbox", [("a", value)], schema)
    stream_df = stream_table(spark, str(tmp_path / "inbox"), schema, bytes_per_batch=1)
    query = for_each_batch(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        str(tmp_path / "at"),
    )
    query.awaitTermination()
    assert batch_sizes == [1, 1, 1]
