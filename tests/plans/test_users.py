"""All names and email addresses in these tests are synthetic."""

import json

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    append_stream_file,
    make_message,
    table,
)
from tillhouse.plans.users.notices import read_notified_emails, reconcile_notices
from tillhouse.plans.users.registration import register_users
from tillhouse.schemas import NOTIFICATION_PREFIX, NOTIFICATION_TOPIC, USERS_SCHEMA
from tillhouse.sources.broker import FolderBroker


def make_request(seq, name, email):
    return (seq, timestamp_at(), json.dumps({"name": name, "email": email}))


EXISTING_USERS = [(7, "Old", "old@x.test")]
REQUESTS = [
    make_request(1, None, "a@x.test"),
    make_request(2, "", "a@x.test"),
    make_request(3, "Again", "a@x.test"),
    make_request(4, "Taken", "old@x.test"),
    make_request(5, "Upper", "A@x.test"),
]
EXPECTED_DECISIONS = [
    (1, "invalid", None, None, None),
    (2, "created", 8, "", "a@x.test"),
    (3, "email_repeated", None, "Again", "a@x.test"),
    (4, "email_stored", None, "Taken", "old@x.test"),
    (5, "created", 9, "Upper", "A@x.test"),
]


def test_missing_notifications_are_resent_only_once(spark, tmp_path):
    notified_emails = ["twice", "twice", "stray", "fine"]
    append_stream_file(
        tmp_path,
        [
            make_message(n, NOTIFICATION_PREFIX + email, topic=NOTIFICATION_TOPIC)
            for n, email in enumerate(notified_emails)
        ],
    )
    broker = FolderBroker(spark, str(tmp_path))
    user_emails = ["twice", "fine", "lost", "lost", None]
    users = table(
        spark, [(n, "x", email) for n, email in enumerate(user_emails)], USERS_SCHEMA
    )

    unresolved_discrepancies = [
        ("twice", "repeated", 0, 2),
        ("stray", "stray", None, 1),
    ]
    assert_same_rows(
        reconcile_notices(users, broker),
        [*unresolved_discrepancies, ("lost", "lost", 2, 0)],
    )
    assert_same_rows(reconcile_notices(users, broker), unresolved_discrepancies)
    assert_same_rows(read_notified_emails(broker), zip([*notified_emails, "lost"]))
