"""Joins that stay parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import shuffle_partitions


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    Spark broadcasts the lookup if its size is below the session's threshold. Otherwise, adaptive
    query execution (AQE) splits the skewed partitions of ``facts`` across tasks. This requires a
    dedicated shuffle on both sides of the join, which a plain join next to an aggregation on the
    same keys lacks. A null-safe comparison hashes the keys differently, which forces that shuffle.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Use ``left`` for facts that come
    directly from an ``explode``: Spark estimates them at their pre-explode size, and an inner join
    would allow it to broadcast them.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    if not match_nulls:
        lookup = filter_not_null(lookup, *keys)
        facts = (
            filter_not_null(facts, *keys) if how in ("inner", "left_semi") else facts
        )
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return facts.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    tile_rows: int = 512,
) -> DataFrame:
    """Inner join with salting, for keys that have many rows on both sides.

    Such keys produce far more output than their input size suggests, which AQE cannot detect. Each
    key's left rows are hashed by ``salt_by`` into salt buckets of about ``tile_rows`` rows. Its
    right rows are replicated to every bucket, and the buckets are distributed across tasks.
    """
    salt_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / tile_rows).alias("_tiles")
    )
    hot_keys = salt_counts.filter(F.col("_tiles") > 1)
    num_salts = F.coalesce("_tiles", F.lit(1))
    num_partitions = shuffle_partitions(left.sparkSession)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = skew_join(df, hot_keys, keys, "left").withColumn("_tile", salt)
        return salted.drop("_tiles").repartition(num_partitions, *keys, "_tile")

    left_salt = F.pmod(F.xxhash64(salt_by), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        add_salt(left, left_salt)
        .join(add_salt(right, all_salts), [*keys, "_tile"])
        .drop("_tile")
    )


def translated(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the values of ``columns`` using a two-column ``mapping`` that must cover them all."""
    for column in columns:
        joined = skew_join(df, mapping.toDF(column, "_translation"), [column])
        df = joined.withColumn(column, F.col("_translation")).drop("_translation")
    return df


def null_safe_anti_join(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing``, treating nulls as equal.

    Keys must be unique in ``df``. ``existing`` is first filtered to those keys with a semi join, so
    a small batch is checked against a large table by scanning that table without shuffling it.
    """
    matched_keys = skew_join(
        existing.select(*keys), df.select(*keys), keys, "left_semi", match_nulls=True
    )
    return skew_join(df, matched_keys.distinct(), keys, "left_anti", match_nulls=True)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that push down to the scan."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df
