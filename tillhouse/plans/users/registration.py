"""Batch registration: create a user and a notification for each valid request with a new email."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.payloads import try_decode_utf8
from tillhouse.operators.joins import null_safe_anti_join, skew_join
from tillhouse.operators.keys import with_admission_status, assign_ids
from tillhouse.plans.users.notices import publish_notifications, read_notified_emails
from tillhouse.plans.users.storage import open_user_table
from tillhouse.plans.users.validation import validate_requests
from tillhouse.schemas import NOTIFICATION_TOPIC
from tillhouse.sources import files
from tillhouse.sources.batch_table import BatchTable
from tillhouse.sources.broker import Broker, FolderBroker
from tillhouse.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from tillhouse.sources.tables import load_for_parsing, load_table, overwrite_table

DECISIONS_SCHEMA = (
    "request_seq bigint, status string, id bigint, name string, email string"
)

_STATUS_BY_ADMISSION = {
    "no_key": "invalid",
    "stored": "email_stored",
    "repeated": "email_repeated",
    "admitted": "created",
}


def check_email_availability(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return each request's name and email, and whether that email is available."""
    parsed = materialize(validate_requests(requests).drop("errors"))
    return with_admission_status(parsed, users, "email", "request_seq")


def decide_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return one decision per request, as if processed sequentially in ``request_seq`` order."""
    decisions = assign_ids(
        check_email_availability(requests, users), users, "request_seq"
    )
    return decisions.replace(_STATUS_BY_ADMISSION, subset=["admission"]).select(
        "request_seq", F.col("admission").alias("status"), "id", "name", "email"
    )


def created_users(decisions: DataFrame) -> DataFrame:
    """Return ``request_seq``, ``id``, ``name`` and ``email`` for requests that created a user."""
    return decisions.filter(F.col("status") == "created").drop("status")


class UserRegistry:
    """Keeps the user table and notification topic consistent using a write-ahead log (the ledger).

    A batch's decisions, including rejections, are first committed to the ledger. Users are then
    inserted, notifications are published, and the batch is marked as applied. After a crash, an
    incomplete batch is recovered from the ledger before the next is processed. Requires a single
    writer.
    """

    def __init__(self, broker: Broker, user_table: str, ledger: str):
        self.spark = broker.spark
        self.broker = broker
        self.users = open_user_table(self.spark, user_table)
        self.ledger = BatchTable(self.spark, ledger, DECISIONS_SCHEMA)

    def register(self, requests: DataFrame) -> None:
        """Process the requests that are not yet recorded in the ledger."""
        with short_lived_scratch(self.spark):
            if self.ledger.exists() and not files.exists(
                self.spark, self._applied_marker()
            ):
                self._apply_last_batch(resuming=True)

            if self.ledger.exists():
                requests = materialize(self._undecided(requests))
                if requests.isEmpty():
                    return
            decisions = decide_requests(requests, self.users.read())
            self.ledger.append(decisions, self.ledger.last_batch_id() + 1)
            self._apply_last_batch(resuming=False)
            self.ledger.fold(lambda df: df.orderBy("request_seq"))

    def _undecided(self, requests: DataFrame) -> DataFrame:
        """Return unprocessed requests, skipping ledger files outside their sequence range."""
        min_seq, max_seq = requests.agg(
            F.min("request_seq"), F.max("request_seq")
        ).first()
        existing_decisions = self.ledger.read().filter(
            F.col("request_seq").between(min_seq, max_seq)
        )
        return null_safe_anti_join(requests, existing_decisions, ["request_seq"])

    def _apply_last_batch(self, resuming: bool) -> None:
        new_users = created_users(self.ledger.read_last())
        self.users.insert_missing(new_users)
        if resuming:
            new_users = null_safe_anti_join(
                new_users, read_notified_emails(self.broker), ["email"]
            )
        publish_notifications(new_users, self.broker)
        files.write_text(self.spark, self._applied_marker())

    def _applied_marker(self) -> str:
        return f"{self.ledger.path}/_applied/{self.ledger.last_batch_id()}"


def register_users(
    requests: DataFrame, broker: Broker, user_table: str, ledger: str
) -> DataFrame:
    """Process the requests and return their decisions. Replays add no users or notifications."""
    registry = UserRegistry(broker, user_table, ledger)
    registry.register(requests)
    request_keys = requests.select("request_seq")
    return skew_join(registry.ledger.read(), request_keys, ["request_seq"], "left_semi")


def create_scratch_locations(
    spark: SparkSession, data_dir: str
) -> tuple[FolderBroker, str, str]:
    """Set up an empty broker, a copy of the user table and a new ledger path in scratch space."""
    scratch_dir = create_scratch_folder(spark, "registry")
    overwrite_table(load_table(spark, data_dir, "users"), f"{scratch_dir}/users")
    return (
        FolderBroker(spark, f"{scratch_dir}/topics"),
        f"{scratch_dir}/users",
        f"{scratch_dir}/ledger",
    )


def user_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all sign-up requests against a copy of the user table and return the decisions."""
    requests = load_for_parsing(spark, data_dir, "signup_requests")
    return register_users(requests, *create_scratch_locations(spark, data_dir))


def unique_key_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check email availability for each sign-up request (dry run)."""
    requests = load_for_parsing(spark, data_dir, "signup_requests")
    return check_email_availability(requests, load_table(spark, data_dir, "users"))


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users that the sign-up requests would create, with surrogate keys (dry run)."""
    requests = load_for_parsing(spark, data_dir, "signup_requests")
    return created_users(
        decide_requests(requests, load_table(spark, data_dir, "users"))
    )


def user_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish notifications for accepted sign-up requests to a new topic and read them back."""
    broker = FolderBroker(spark, create_scratch_folder(spark, "topics"))
    publish_notifications(
        unique_key_admission(spark, data_dir).filter(F.col("admission") == "admitted"),
        broker,
    )
    return broker.read(NOTIFICATION_TOPIC).select(
        "topic",
        F.col("msg_key").isNotNull().alias("has_key"),
        try_decode_utf8("msg_value").alias("message"),
        F.octet_length("msg_value").alias("value_bytes"),
    )
