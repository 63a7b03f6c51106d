"""Stateful streaming operators, state store configuration and state inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources import files

# For state that may exceed memory: all state on a cluster, and state not bounded by a watermark.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count for progress metrics would cost a lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def count_occurrences(stream: DataFrame) -> DataFrame:
    """In update mode, emit each distinct row with a running ``copies`` count and ``is_new``."""
    # In a stream, current_timestamp() is the micro-batch timestamp, which is stable across replays.
    with_batch_time = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return with_batch_time.groupBy(*stream.columns).agg(
        F.count("*").alias("copies"), is_new.alias("is_new")
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """In update mode, emit each distinct row once, in the micro-batch where it first arrives.

    ``dropDuplicates`` would shuffle all duplicates of a hot key to one task; an aggregation
    combines them before the shuffle.
    """
    return count_occurrences(stream).filter("is_new").select(*stream.columns)


def read_state_store(
    spark: SparkSession, checkpoint: str, **options: str
) -> DataFrame | None:
    """Return a stopped query's state store values, or None if no batch has been committed."""
    if not files.exists(spark, f"{checkpoint}/commits/[0-9]*"):
        return None
    return (
        spark.read.format("statestore")
        .options(**options)
        .load(checkpoint)
        .select("value.*")
    )
