"""Detect likely duplicate accounts whose emails differ only in case or surrounding spaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import ascii_lower, trim_to_null
from tillhouse.operators.joins import skew_join
from tillhouse.sources.tables import load_table


def find_lookalikes(users: DataFrame) -> DataFrame:
    """Return users sharing a normalized email (``mailbox``), with their group's oldest account."""
    accounts = users.select(
        "id", "email", ascii_lower(trim_to_null("email")).alias("mailbox")
    )
    mailbox_stats = accounts.groupBy("mailbox").agg(
        F.min("id").alias("oldest_id"), F.count("*").alias("accounts")
    )
    return skew_join(accounts, mailbox_stats.filter(F.col("accounts") > 1), ["mailbox"])


def email_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored users whose emails differ only in case or surrounding spaces."""
    return find_lookalikes(load_table(spark, data_dir, "users"))
