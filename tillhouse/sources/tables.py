"""Path-based data lake tables. Parquet is the default; any installed format can be specified."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.values import named
from tillhouse.operators.joins import null_safe_anti_join
from tillhouse.operators.reshape import create_empty_df
from tillhouse.sources import files
from tillhouse.sources.batch_table import BatchTable
from tillhouse.sources.delta_table import DELTA, DeltaTable

SharedTable = BatchTable | DeltaTable

BYTES_PER_BATCH = 4 * 1024**3

_MIN_BYTES_PER_TASK = 256 * 1024
_SPARK_SPLIT_THRESHOLD_BYTES = 32 * 1024**2

# The first glob detects a batch table; the second also detects file sinks and partitioned tables.
_BATCH_FOLDER_GLOB = "{added_*,merged_*}"
_NESTED_LAYOUT_GLOB = "{added_*,merged_*,_spark_metadata,*=*}"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several of the standard tables."""
    return [load_table(spark, data_dir, name) for name in names]


def load_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table of raw text with enough partitions to parallelize expensive parsing."""
    return repartition_small_file(
        load_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def repartition_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across cores if ``path`` is a single file too small for Spark to split."""
    size_bytes = files.file_size(df.sparkSession, path) or 0
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < _SPARK_SPLIT_THRESHOLD_BYTES
        else df
    )


def open_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    table_format: str | None = None,
) -> SharedTable:
    """Open the Delta or file-based table at ``path`` for appending or rewriting."""
    table_format = table_format or _detect_format(spark, path)
    if table_format == DELTA:
        return DeltaTable(spark, path, schemas.as_schema(schema) if schema else None)
    return BatchTable(spark, path, schema, table_format)


def initialize_if_absent(table: SharedTable, initial_df: DataFrame | None) -> None:
    """Seed the table with ``initial_df``, if provided, unless the table already exists."""
    if initial_df is not None and not table.exists():
        table.add(initial_df)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    table_format: str | None = None,
) -> DataFrame:
    """Read a table written by any job. Delta, ORC and Parquet are detected automatically.

    If a schema is provided, a table with no data files returns an empty DataFrame.
    """
    schema = schemas.as_schema(schema) if schema else None
    if not files.exists(spark, path) and files.exists(spark, _backup_path(path)):
        path = _backup_path(path)
    table_format = table_format or _detect_format(spark, path)
    if table_format == DELTA or files.exists(spark, f"{path}/{_BATCH_FOLDER_GLOB}"):
        return open_table(spark, path, schema, table_format).read()
    df = spark.read.load(path, table_format, schema)
    return df.select(*map(named, schema.names)) if schema else df


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
    table_format: str | None = None,
) -> DataFrame:
    """Stream the rows appended to a table or directory tree exactly once, oldest first.

    Rows rewritten by compaction are not re-emitted.
    """
    reader = spark.readStream.format(
        table_format := table_format or _detect_format(spark, path)
    )
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if table_format == DELTA:
        return reader.load(path).select(*schema.names)
    df = reader.schema(schema).option("recursiveFileLookup", True).load(path)
    return df.filter(~F.col("_metadata.file_path").rlike(r"/merged_-?\d+_\d+/"))


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    table_format: str = "parquet",
) -> DataFrame:
    """Overwrite the whole table and read it back. A failure leaves the previous version intact.

    Non-Delta formats are written to a staging directory and then renamed into place. The previous
    version is retained until the table's owner deletes it; see ``list_superseded``.
    """
    spark = df.sparkSession
    writer = _build_overwrite_writer(df, partition_by, "static")
    if table_format == DELTA:
        writer.save(path, DELTA)
    else:
        staging_path = f"{_versions_dir(path)}/new-{uuid4().hex}"
        writer.save(staging_path, table_format)
        if files.exists(spark, path):
            _archive_backup(spark, path)
            files.reveal(spark, path, _backup_path(path))
        files.reveal(spark, staging_path, path)
        _archive_backup(spark, path)
    return read_table(spark, path, df.schema, table_format)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], table_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    _build_overwrite_writer(df, partition_by, "dynamic").save(path, table_format)


def list_superseded(spark: SparkSession, table: str) -> str:
    """List a table's superseded paths, one per line. They can be deleted once no reader uses them."""
    versions = (
        f"{_versions_dir(table)}/{name}"
        for name in files.list_names(spark, _versions_dir(table))
    )
    replaced_paths = [
        path
        for path in versions
        if path.startswith(f"{_versions_dir(table)}/replaced-")
    ]
    return "\n".join(replaced_paths + BatchTable(spark, table).superseded())


def _versions_dir(path: str) -> str:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_versions/{name}"


def _backup_path(path: str) -> str:
    """Return the path that serves the previous version between the two renames of an overwrite."""
    return f"{_versions_dir(path)}/outgoing"


def _archive_backup(spark: SparkSession, path: str) -> None:
    if files.exists(spark, _backup_path(path)):
        files.reveal(
            spark, _backup_path(path), f"{_versions_dir(path)}/replaced-{uuid4().hex}"
        )


def _detect_format(spark: SparkSession, path: str) -> str:
    if files.exists(spark, f"{path}/_delta_log"):
        return DELTA
    return "orc" if files.first_file(spark, path).endswith(".orc") else "parquet"


def _build_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    if not partition_by:
        return df.write.mode("overwrite")
    # Rebalance to write one file per small partition and split large partitions across tasks.
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    return writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)


class InsertOnlyTable(Protocol):
    """A table whose existing rows are immutable."""

    def read(self) -> DataFrame:
        """Return the stored rows, or an empty DataFrame if the table does not exist yet."""

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows whose key is not already present, creating the table if needed."""


@dataclass(frozen=True)
class FileTable:
    """An ``InsertOnlyTable`` in the data lake. Concurrent writers are not supported.

    An interrupted insert may leave a partial write; a retry adds only the missing rows. Inserts skip
    scanning files whose values for the first key column are all below the incoming minimum.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return read_table(self.spark, self.path, self.schema)

    def insert_missing(self, df: DataFrame) -> None:
        table_format = _detect_format(self.spark, self.path)
        if table_format == "parquet" and files.exists(
            self.spark, f"{self.path}/{_NESTED_LAYOUT_GLOB}"
        ):
            raise ValueError(
                f"{self.path} is partitioned or kept by another job; added files would go unseen"
            )
        first_key = F.col(self.keys[0])
        existing_df = self.read().filter(
            first_key.isNull() | (first_key >= df.agg(F.min(first_key)).first()[0])
        )
        missing_df = null_safe_anti_join(
            df.select(*self.schema.names), existing_df, self.keys
        )
        missing_df.write.save(self.path, table_format, mode="append")
