"""Helpers for applying batch functions to text columns, with memory bounded by bytes, not rows."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.llm.arrays import find_run_offsets
from tillhouse.llm.texts import Texts
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize

Columns = dict[str, np.ndarray | pa.Array]

# Small batches keep a task's working arrays close to the size of the CPU cache.
BATCH_BYTES = 1 << 19

# Per-row overhead added to the text size, so that a batch of empty texts is also bounded.
_ROW_BYTES = 64

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's Tillhouse location to the worker PYTHONPATH, in case it is not installed."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    package_root = str(Path(tillhouse.__file__).resolve().parent.parent)
    if package_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, package_root])


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and immediately delete its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def estimate_shuffle_partitions(
    spark: SparkSession, total_bytes: int, min_partition_bytes: int
) -> int:
    """Estimate the shuffle partition count for ``total_bytes`` from the advisory partition size."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    return max(
        math.ceil(total_bytes / max(advisory_bytes, min_partition_bytes)),
        shuffle_partitions(spark),
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a 16-byte key that distinguishes documents even if their ids are duplicated or null."""
    parts = (F.col(id_column).cast("string"), F.xxhash64(text_column).cast("string"))
    return F.unhex(F.md5(F.concat_ws(":", *parts)))


def schema_with_id(df: DataFrame, extra_fields: str) -> str:
    """Return a DDL schema with the ``id`` column of ``df`` followed by ``extra_fields``."""
    return f"id {dict(df.dtypes)['id']}, {extra_fields}"


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert a dict of arrays to a record batch with exactly the given schema."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of arrays."""
    add_package_to_worker_path(df.sparkSession)
    schema, arrow_schema = _resolve_schemas(schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that yields dicts of arrays.

    The caller is responsible for limiting group sizes.
    """
    add_package_to_worker_path(df.sparkSession)
    schema, arrow_schema = _resolve_schemas(schema)

    def process_group(group: pa.Table) -> pa.Table:
        batches = [to_record_batch(columns, arrow_schema) for columns in func(group)]
        return pa.Table.from_batches(batches, arrow_schema)

    return df.groupBy(key).applyInArrow(process_group, schema)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches into slices of about ``batch_bytes`` of ``text``, with at least one row each."""
    for batch in batches:
        for start, size in _compute_batch_slices(batch["text"], batch_bytes):
            batch_slice = batch.slice(start, size)
            yield batch_slice, Texts.of(batch_slice["text"])


def annotate_rows(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    text_column: Column | str,
    *extra_columns: Column,
) -> DataFrame:
    """Return each input row as the struct ``row`` and ``func``'s result as the struct ``found``.

    ``func`` receives a batch of texts, plus ``extra_columns`` as Arrow arrays. The rest of the row
    never leaves the JVM, and input column names cannot collide with result columns.
    """
    add_package_to_worker_path(df.sparkSession)
    schema, arrow_schema = _resolve_schemas(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = []
        for start, size in _compute_batch_slices(columns[0], BATCH_BYTES):
            texts, *extra_arrays = (column.slice(start, size) for column in columns)
            results.append(
                to_record_batch(
                    func(Texts.of(texts), *extra_arrays), arrow_schema
                ).to_struct_array()
            )
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    # Spark would inline a deterministic UDF into each filter on its result and re-evaluate it.
    result_struct = F.arrow_udf(process_batch, schema).asNondeterministic()(
        text_column, *extra_columns
    )
    return df.select(F.struct("*").alias("row"), result_struct.alias("found"))


def _compute_batch_slices(
    texts: pa.Array, batch_bytes: int
) -> Iterator[tuple[int, int]]:
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    offsets = find_run_offsets((np.cumsum(sizes) - sizes) // batch_bytes)
    return zip(offsets[:-1].tolist(), np.diff(offsets).tolist())


def _resolve_schemas(schema: StructType | str) -> tuple[StructType, pa.Schema]:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return schema, to_arrow_schema(schema)
