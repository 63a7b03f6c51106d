"""Deterministic sampling with an exact sample size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import fingerprint, named
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import repeat_rows
from tillhouse.sources.scratch import materialize

DEFAULT_SEED = 42


def sample_rows(rows: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Each occurrence of a row gets a sort key hashed from the seed, the row's content and its copy
    number, and the rows with the lowest keys are selected. The sample is therefore independent of
    row order and partitioning. Only fingerprints are shuffled; a second scan fetches the sampled
    rows.
    """
    row_count = rows.count()
    if row_count <= size:
        return rows

    fingerprinted_df = rows.withColumn("_row", fingerprint(*map(named, rows.columns)))
    occurrences = repeat_rows(
        fingerprinted_df.groupBy("_row").count(), "count", "_copy"
    )
    sort_key = F.xxhash64(F.lit(seed), "_row", "_copy") / 2.0**64 + 0.5
    # The probability that fewer than ``size`` keys fall below this threshold is under 1e-20.
    # Pre-filtering keeps the final sort near ``size`` rows regardless of the partition count.
    threshold = (size + 10 * math.sqrt(size) + 100) / row_count
    candidates = occurrences.select("_row", sort_key.alias("_ticket")).filter(
        F.col("_ticket") <= threshold
    )
    sampled_fingerprints = materialize(
        candidates.orderBy("_ticket", "_row").limit(size).select("_row")
    )

    matched_df = skew_join(
        fingerprinted_df, sampled_fingerprints.distinct(), ["_row"], "left_semi"
    ).distinct()
    return sampled_fingerprints.join(matched_df, "_row").drop("_row")
