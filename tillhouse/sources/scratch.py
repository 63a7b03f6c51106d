"""Scratch space on shared storage for intermediate results that must survive executor loss.

All data is stored under ``spark.checkpoint.dir``. Only directories created by this module are
deleted, either on application exit or at the end of the enclosing ``short_lived_scratch`` block.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_single_node
from tillhouse.sources import files

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_node(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory and return its path."""
    scratch_dir = f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"
    file_system, hadoop_path = files.locate(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    scoped_dirs = _scoped_scratch_folders.get()
    if scoped_dirs is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit so long-running jobs don't accumulate them."""
    scoped_dirs: list[str] = []
    token = _scoped_scratch_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for scratch_dir in scoped_dirs:
            file_system, hadoop_path = files.locate(spark, scratch_dir)
            file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, optionally in another session.

    This truncates lineage and prevents recomputation from changing the result. It also gives Spark
    accurate size statistics, so later joins broadcast the DataFrame only if it is actually small.
    """
    spark = spark or rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across multiple writes, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
