"""Batch equivalents of a database's unique constraint and id sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import first_matching_label
from tillhouse.operators.joins import skew_join, filter_not_null
from tillhouse.operators.ordering import numbered
from tillhouse.sources.scratch import materialize


def with_admission_status(
    incoming: DataFrame, existing: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Add an ``admission`` column with the result of a uniqueness check on ``key``.

    It is ``no_key`` for a null key, ``stored`` if the key is in ``existing``, ``repeated`` if an
    earlier incoming row has it, and otherwise ``admitted``. ``order_by`` must be unique.
    """
    first_per_key = (
        filter_not_null(incoming, key).groupBy(key).agg(F.min(order_by).alias("_first"))
    )
    batch_keys = materialize(first_per_key)
    # Filter existing keys to those in the batch, so that a small batch does not shuffle them all.
    conflicts = skew_join(
        existing.select(key), batch_keys.select(key), [key], "left_semi"
    ).distinct()
    key_status = batch_keys.join(
        conflicts.withColumn("_taken", F.lit(True)), key, "left"
    )
    admission = first_matching_label(
        no_key=F.col(key).isNull(),
        stored=F.col("_taken"),
        repeated=F.col(order_by) != F.col("_first"),
        admitted=F.lit(True),
    )
    joined = skew_join(incoming, key_status, [key], "left")
    return joined.select(*incoming.columns, admission.alias("admission"))


def assign_ids(
    incoming: DataFrame, existing: DataFrame, order_by: str, id_column: str = "id"
) -> DataFrame:
    """Assign admitted rows consecutive ids after the existing maximum, in order; others get null."""
    max_id = existing.agg(F.max(id_column)).first()[0] or 0
    ranked = numbered(incoming, [order_by], "_place", keys=["admission"])
    new_id = F.when(F.col("admission") == "admitted", F.col("_place") + max_id)
    return ranked.select(*incoming.columns, new_id.alias(id_column))
