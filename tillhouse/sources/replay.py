"""Replay stored rows in batches for jobs that ingest a directory incrementally."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources import files
from tillhouse.sources.scratch import create_scratch_folder

ROWS_PER_BATCH = 100_000_000


def replay_batches(
    df: DataFrame, landing_dir: str, batch_col: Column, num_batches: int
) -> Iterator[str]:
    """Publish rows to ``landing_dir`` one batch at a time, yielding each batch's directory.

    ``batch_col`` assigns each row a batch ID from 0 to ``num_batches - 1``. Rows are written once,
    unchanged, and each batch is published atomically, even if it is empty.
    """
    spark = df.sparkSession
    staging_dir = f"{create_scratch_folder(spark, 'replay')}/rows"
    df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
        staging_dir
    )
    files.make_folder(spark, landing_dir)
    for batch_id in range(num_batches):
        source = f"{staging_dir}/delivery={batch_id}"
        target = f"{landing_dir}/delivery-{batch_id}"
        files.make_folder(spark, source)
        files.reveal(spark, source, target)
        yield target


def replay_in_order(
    df: DataFrame, landing_dir: str, order_by: Column | None = None
) -> Iterator[str]:
    """Replay rows in roughly equal batches, by a numeric ``order_by`` column or in storage order.

    Uses enough batches to keep each within about ``ROWS_PER_BATCH`` rows, with a minimum of two.
    """
    num_batches = max(2, math.ceil(df.count() / ROWS_PER_BATCH))
    keyed_df = df.withColumn(
        "delivery", F.monotonically_increasing_id() if order_by is None else order_by
    )
    quantiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = keyed_df.agg(
        F.percentile_approx("delivery", quantiles, 50 * num_batches)
    ).first()[0]
    lower_boundaries = F.filter(
        F.lit(boundaries or [0]), lambda boundary: boundary < F.col("delivery")
    )
    return replay_batches(keyed_df, landing_dir, F.size(lower_boundaries), num_batches)
