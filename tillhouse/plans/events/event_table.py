"""Silver event table shared by ingestion, backfill, compaction and downstream streams."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import utc_date
from tillhouse.operators.reshape import union_all
from tillhouse.schemas import EVENT_PAYLOAD_SCHEMA
from tillhouse.sources.batch_table import BatchTable
from tillhouse.sources.tables import open_table

DAY_COLUMN = "event_date"

_TIME_COLUMNS = ("timestamp", "event_time")


class EventTable:
    """An event table that keeps its existing schema, or uses ``new_schema`` if it is new.

    The event time column may be named ``timestamp`` or ``event_time``. On append, it is renamed to
    match the table, and missing columns are filled with nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_format: str | None = None,
        new_schema: StructType = EVENT_PAYLOAD_SCHEMA,
    ):
        table = open_table(spark, path, None, table_format)
        self.schema = table.read().schema if table.exists() else new_schema
        self.stored = open_table(spark, path, self.schema, table_format)
        self.time = next(name for name in self.schema.names if name in _TIME_COLUMNS)

    def fitted(self, events: DataFrame) -> DataFrame:
        """Align ``events`` to the table's columns, dropping extras and null-filling missing ones."""
        renamed = events.withColumnsRenamed(dict.fromkeys(_TIME_COLUMNS, self.time))
        missing_fields = (
            field for field in self.schema if field.name not in renamed.columns
        )
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in missing_fields
        }
        return renamed.withColumns(null_columns).select(*self.schema.names)

    def append(self, events: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. The write is idempotent per ``batch_id``."""
        self.stored.append(self.fitted(events), batch_id)


def read_events(
    spark: SparkSession, silver: str, table_format: str | None = None
) -> DataFrame:
    """Read the silver table with ``event_date``. Filtering on it prunes compacted partitions."""
    table = EventTable(spark, silver, table_format)
    stored = table.stored
    event_date = utc_date(table.time)
    if not isinstance(stored, BatchTable):
        return stored.read().withColumn(DAY_COLUMN, event_date)

    dirs_by_base_path: dict[str, list[str]] = {}
    parts = stored.parts()
    for part in filter(is_one_day, parts):
        dirs_by_base_path.setdefault(f"{silver}/{part}".rpartition("/")[0], []).append(
            f"{silver}/{part}"
        )
    schema_with_date = StructType([*table.schema]).add(DAY_COLUMN, "date")
    compacted = (
        spark.read.load(
            partition_dirs, stored.file_format, schema_with_date, basePath=base_path
        )
        for base_path, partition_dirs in dirs_by_base_path.items()
    )
    uncompacted = stored.read([part for part in parts if not is_one_day(part)])
    return union_all([uncompacted.withColumn(DAY_COLUMN, event_date), *compacted])


def is_one_day(part: str) -> bool:
    """Return whether ``part`` is a date partition directory."""
    return f"{DAY_COLUMN}=" in part


def day_partition_dir(event_date: date | None) -> str:
    """Return Spark's partition directory name for a date, or the default partition for ``None``."""
    return f"{DAY_COLUMN}={event_date or '__HIVE_DEFAULT_PARTITION__'}"
