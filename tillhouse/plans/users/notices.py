"""Publish new-user notifications and reconcile them against the user table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.payloads import try_decode_utf8
from tillhouse.functions.values import first_matching_label
from tillhouse.operators.joins import filter_not_null
from tillhouse.schemas import NOTIFICATION_PREFIX, NOTIFICATION_TOPIC
from tillhouse.sources.broker import Broker, FolderBroker, filter_by_topic
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_tables


def publish_notifications(users: DataFrame, broker: Broker) -> None:
    """Publish one notification for the ``email`` of each row."""
    broker.publish(
        users.select(F.concat(F.lit(NOTIFICATION_PREFIX), "email")), NOTIFICATION_TOPIC
    )


def read_notified_emails(broker: Broker) -> DataFrame:
    """Read the ``email`` of each notification retained in the topic, ignoring other messages."""
    messages = broker.read(NOTIFICATION_TOPIC).select(
        try_decode_utf8("msg_value").alias("text")
    )
    email = F.substr("text", F.lit(len(NOTIFICATION_PREFIX) + 1)).alias("email")
    return messages.filter(F.col("text").startswith(NOTIFICATION_PREFIX)).select(email)


def reconcile_notices(users: DataFrame, broker: Broker) -> DataFrame:
    """Publish missing notifications and return the discrepancies found before publishing.

    An email is ``lost`` if it has no notification, ``stray`` if it has no matching user, and
    otherwise ``repeated`` if it has multiple notifications.
    """
    user_emails = filter_not_null(users, "email").select("email", "id")
    all_emails = user_emails.unionByName(
        read_notified_emails(broker), allowMissingColumns=True
    )
    status = first_matching_label(
        lost=F.col("notices") == 0,
        stray=F.col("user_id").isNull(),
        repeated=F.col("notices") > 1,
    )
    counts = all_emails.groupBy("email").agg(
        F.min("id").alias("user_id"), F.count_if(F.col("id").isNull()).alias("notices")
    )
    email_statuses = counts.select(
        "email", status.alias("status"), "user_id", "notices"
    )
    discrepancies = materialize(filter_not_null(email_statuses, "status"))

    unnotified_users = discrepancies.filter(F.col("status") == "lost")
    if not unnotified_users.isEmpty():
        publish_notifications(unnotified_users, broker)
    return discrepancies


def notification_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored users with retained notifications, backfilling a copy of the topic."""
    users, messages = load_tables(spark, data_dir, "users", "topic_messages")
    broker = FolderBroker(spark, create_scratch_folder(spark, "topics"))
    filter_by_topic(messages, NOTIFICATION_TOPIC).write.parquet(
        f"{broker.folder}/retained"
    )
    return reconcile_notices(users, broker)
