"""Delta Lake equivalents of the ``BatchTable`` write operations, using native writer options."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.reshape import create_empty_df
from tillhouse.sources import files
from tillhouse.sources.batch_table import Transform

DELTA = "delta"


@dataclass(frozen=True)
class DeltaTable:
    """A Delta table with a single streaming writer. Requires Spark's Delta connector."""

    spark: SparkSession
    path: str
    schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has a Delta transaction log."""
        return files.exists(self.spark, f"{self.path}/_delta_log")

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        if self.schema and not self.exists():
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.load(self.path, DELTA)
        return df.select(*self.schema.names) if self.schema else df

    def add(self, df: DataFrame) -> None:
        """Append rows outside a streaming query."""
        df.write.save(self.path, DELTA, "append")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. Delta skips batches that are already committed."""
        df.write.save(
            self.path, DELTA, "append", txnAppId="tillhouse", txnVersion=batch_id
        )

    def rewrite(self, transform: Transform) -> None:
        """Apply ``transform`` to the current rows and overwrite the table with the result."""
        transform(self.read()).write.save(self.path, DELTA, "overwrite")

    def optimize(self, cluster_by: str) -> None:
        """Compact small files and Z-order by the given column."""
        self.spark.sql(f"OPTIMIZE delta.`{self.path}` ZORDER BY (`{cluster_by}`)")
