"""SparkSession defaults and utilities."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_COALESCE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"

# A task can sort and group this many narrow rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 400_000

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark's default INT96 timestamps have no statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "tillhouse",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Pass credentials and connector settings in ``config``."""
    builder = SparkSession.builder.appName(name).config(
        map=DEFAULT_SETTINGS | dict(config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_node(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the local filesystem."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count for steps AQE cannot tune, such as stateful streaming.

    In local mode, defaults to one partition per core unless explicitly configured.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_single_node(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return the shuffle partition count, increased if needed to stay within ``ROWS_PER_TASK``."""
    return max(shuffle_partitions(spark), math.ceil(rows / ROWS_PER_TASK))


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily size shuffles for ``rows``, disabling coalescing unless they fit in one task.

    AQE coalesces partitions by compressed size, so millions of narrow rows can otherwise end up in
    a single task.
    """
    overrides = {SHUFFLE_PARTITIONS: str(estimate_num_partitions(spark, rows))}
    if rows > ROWS_PER_TASK:
        overrides[_COALESCE_PARTITIONS] = "false"
    original_config = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_config.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix removed."""
    return {
        name.removeprefix(prefix): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(prefix)
    }


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in threads so their jobs share the cluster, and return the results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
