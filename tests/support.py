"""Helpers for building small inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas

BASE_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)


def timestamp_at(**offset) -> datetime:
    """Return the timestamp at the given offset from 2024-03-01 00:00 UTC."""
    return BASE_TIME + timedelta(**offset)


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def table(spark, rows, schema) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet_file(path, rows, schema: StructType) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def append_stream_file(
    source_dir, rows, schema: StructType = schemas.MESSAGES_SCHEMA
) -> None:
    """Write the rows to a new Parquet file in a streaming source directory."""
    write_parquet_file(
        Path(source_dir) / f"{len(list(Path(source_dir).glob('*')))}.parquet",
        rows,
        schema,
    )


def make_message(
    offset, payload, sent=BASE_TIME, topic=schemas.EVENT_TOPIC, partition=0
):
    value = payload.encode() if isinstance(payload, str) else payload
    return (topic, partition, offset, sent, 0, None, value)


def make_event_message(offset, user, event_type, product, time, sent=None, partition=0):
    fields = (user, event_type, product, time.isoformat(), "192.0.2.1")
    payload = json.dumps(dict(zip(schemas.EVENT_PAYLOAD_SCHEMA.names, fields)))
    return make_message(offset, payload, sent or time, partition=partition)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with timestamps in UTC."""
    return _ordered(
        tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row)
        for row in df.collect()
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order. Floats use a tolerance, and NaN equals NaN."""
    actual, expected = (
        collect_sorted_rows(rows) if isinstance(rows, DataFrame) else _ordered(rows)
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        rows_match = len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        )
        assert rows_match, f"found {found}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on ``data_dir`` and return column names and rows, with UTC timestamps."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), [
            tuple(
                v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v
                for v in row
            )
            for row in result.fetchall()
        ]


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, query)[1]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the output row count of its first file scan."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def crash_in(owner, name: str, after_calls: int = 0):
    """Patch ``owner.<name>`` to fail after ``after_calls`` calls and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise RuntimeError("staged crash")
        return original(*args, **kwargs)

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="staged crash"
    ):
        yield


def _ordered(rows) -> list[tuple]:
    def sort_key(row):
        non_floats = [None if isinstance(value, float) else value for value in row]
        return repr(non_floats), [
            f"{value + 0:.7g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
