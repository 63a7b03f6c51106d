"""Generate a small synthetic shop dataset covering the edge cases its schemas allow.

Values are sampled from short lists, so ties, duplicates and nulls are common. Timestamps fall on
a 30-minute grid, plus or minus a microsecond, to exercise both sides of every window boundary.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta, timezone

from tests.support import BASE_TIME, write_parquet_file
from tillhouse import schemas

ONE_MICROSECOND = timedelta(microseconds=1)

# The last two IDs sort differently by UTF-8 bytes than by UTF-16 code units.
PRODUCT_IDS = [
    *(f"P{letter}" for letter in "ABCDEFGHIJKL123456"),
    "pa",
    " PA",
    "",
    "Ａ",
    "😀",
]
USER_IDS = [
    "1",
    "2",
    "7",
    "007",
    "9",
    "10",
    "anon-a",
    "anon-b",
    "Anon-a",
    " 1",
    "",
    "Ａ",
    "😀",
]
EVENT_TYPES = [
    *["view"] * 8,
    *["add_to_cart"] * 4,
    *["purchase"] * 5,
    *["remove_from_cart", "search", "wishlist", "VIEW", " purchase ", "İ", "", None],
]
WORDS = [
    "Red",
    "red",
    "oak",
    "Lamp",
    "desk",
    '24"',
    "a,b",
    "c\\d",
    "two\nlines",
    "Café",
    "K",
]
EMAILS = [
    "a@x.test",
    "A@x.test",
    " a@x.test",
    "é@x.test",
    "e\u0301@x.test",
    "",
    "no-at",
    "b@x.test",
]
PRICES = [9.99, 9.99, 20.0, 35.5, 120.0, 0.0, -0.0, -1.0, math.nan, math.inf, None]
COUNTS = [0, 0, 50, 50, 100, 2_000, -1, None]

USERS = [
    (1, "A", "a@x.test"),
    (7, None, None),
    (9, "", ""),
    (10, "é" * 40_000, "é@x.test"),
    (40, "B", "lost@x.test"),
    (41, " b ", "lost@x.test"),
    (42, "C", "Lost@x.test "),
]

# Intentionally malformed payloads and request bodies.
NON_OBJECT_PAYLOADS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "heartbeat",
    '[{"user_id": "1", "name": "n", "email": "e"}]',
    '{"user_id": "1", "name": "n", "email": "cut',
    '{"user_id": "1", "name": "n", "email": "e"} trailing',
    '{"user_id": "1", "name": "n", "email": "e"}{"user_id": "2"}',
    '{"user_id": "1", "name": "n", "email": "e"}]',
    "{'user_id': '1', 'name': 'n', 'email': 'e'}",
]


def write_edge_case_dataset(output_dir, seed: int = 7) -> str:
    rng = random.Random(seed)
    events = _generate_events(rng)
    tables = {
        "products": _add_duplicates(
            rng, [_generate_product(rng) for _ in range(60)] + [(None,) * 11]
        ),
        "categories": [
            (1, "Lamps"),
            (1, "Lamps"),
            (2, "b"),
            (2, "B"),
            (3, None),
            (9, ""),
            (None, "x"),
        ],
        "product_csv": _assign_random_ids(
            rng, [_generate_product_csv_record(rng) for _ in range(70)] + ["", " "]
        ),
        "category_csv": _assign_random_ids(
            rng,
            [
                "1,Lamps",
                '2,"Desks, ""big"""',
                "2, b ",
                "3,NA",
                "4,",
                ",x",
                "x,y",
                "5",
                "",
                "1,a,b",
            ],
        ),
        "user_events": events,
        "topic_messages": _generate_messages(rng, events),
        "users": list(USERS),
        "signup_requests": [
            (seq, BASE_TIME, body)
            for seq, body in _assign_random_ids(rng, _generate_requests(rng))
        ],
        "consumer_offsets": _generate_committed_offsets(random.Random(seed)),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet_file(
            output_dir / f"{name}.parquet", rows, schemas.TABLE_SCHEMAS[name]
        )
    return str(output_dir)


def _generate_committed_offsets(rng):
    groups = ["job", "Job", "", "other"]
    topics = [schemas.EVENT_TOPIC, "User_Events", "unused"]
    offsets = [None, 0, 99_951, 99_960, 99_975, 100_020, 10**9]
    return [
        (
            3 * seq,
            *map(rng.choice, (groups, topics, [0, 1, 2, 9], offsets)),
            BASE_TIME - seq * ONE_MICROSECOND,
        )
        for seq in range(50)
    ]


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 8)


def _assign_random_ids(rng, values):
    return list(zip(rng.sample(range(-(10**3), 10**15), len(values)), values))


def _generate_title(rng):
    return rng.choice(
        [" ".join(rng.sample(WORDS, rng.randint(1, 5)))] * 8 + ["", "  ", "NA", None]
    )


def _generate_product(rng):
    return (
        rng.choice([*PRODUCT_IDS, None]),
        _generate_title(rng),
        rng.choice([f"image-{rng.randrange(300)}", "", None]),
        rng.choice([" padded ", "ends\\", "#hash", "cr\r\nlf", None]),
        rng.choice([0.0, 3.5, 4.5, 5.0, 45.0, math.nan, None]),
        rng.choice(COUNTS),
        rng.choice(PRICES),
        rng.choice(PRICES),
        rng.choice([1, 1, 2, 2, 3, 4, None]),
        rng.choice([True, False, False, None]),
        rng.choice(COUNTS),
    )


def _generate_product_csv_record(rng):
    prices = ["9.99", "20.0", "3.55e1", "0.0", "-1", "", "9.99", "20", "$12.99"]
    counts = ["0", "50", "100", "-1", "", "0", "50", "7", "1,204 ratings"]
    fields = [
        rng.choice([*PRODUCT_IDS[3:], "NEW1", "NEW2"]),
        _generate_title(rng),
        rng.choice(["image", "None", "n/a", ""]),
        rng.choice([" padded ", "ends\\", 'a\\"b']),
        rng.choice(["4.5", "0.0", "5", "4.5", "3", "N/A"]),
        rng.choice(counts),
        rng.choice(prices),
        rng.choice(prices[:6]),
        rng.choice(["1", "2", "3", "4", "8", ""]),
        rng.choice(["True", "false", "FALSE", ""]),
        rng.choice(["0", "50"] * 8 + ["9" * 20]),
        "surplus",
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting).writerow(
        fields[: rng.choice([11] * 10 + [2, 9, 12])]
    )
    return buffer.getvalue().removesuffix("\r\n")


def _generate_timestamp(rng, start: datetime, day_offsets: list[int]) -> datetime:
    grid_time = start + timedelta(
        days=rng.choice(day_offsets), minutes=30 * rng.randint(-2, 3)
    )
    return grid_time + rng.choice([0, 0, 0, 1, -1]) * ONE_MICROSECOND


def _generate_event(rng, event_time):
    # Skew the keys: one user and one product each account for about a third of the events.
    user_id = rng.choice([*["1"] * 6, *USER_IDS, None])
    address = rng.choice(["proxy", "unknown", "", None, f"home-{len(user_id or '')}"])
    return (
        user_id,
        rng.choice(EVENT_TYPES),
        rng.choice([*["PA"] * 12, *PRODUCT_IDS, "?", None]),
        event_time,
        address,
    )


def _generate_events(rng):
    cutoff = datetime(2024, 2, 19, tzinfo=timezone.utc)
    day_offsets = [-49, -36, -28, -15, -14, -8, -7, -1, 0, 1, 7]
    events = [
        _generate_event(rng, _generate_timestamp(rng, cutoff, day_offsets))
        for _ in range(1_200)
    ]
    for year in (1969, 1970, 2025, 2034):
        events += [
            _generate_event(
                rng, _generate_timestamp(rng, cutoff.replace(year, 1, 1), [0])
            )
            for _ in range(8)
        ]
    events += [_generate_event(rng, None) for _ in range(20)] + [(None,) * 5] * 3
    burst = [
        (*_generate_event(rng, cutoff + timedelta(seconds=2 * n))[:4], "crawler")
        for n in range(59)
    ]
    return _add_duplicates(rng, events) + burst


def _serialize_event(rng, event):
    event_time = event[3] or BASE_TIME
    timestamp_variants = [
        *[event_time.isoformat().replace("+00:00", "Z")] * 6,
        event_time.astimezone(timezone(timedelta(hours=-3, minutes=-30))).isoformat(),
        event_time.replace(tzinfo=None).isoformat(" "),
        int(event_time.timestamp()),
        rng.choice(
            [event_time.timestamp() + 0.5, "Invalid Date", "", None, True, {"at": 1}]
        ),
    ]
    fields = dict(zip(schemas.EVENT_PAYLOAD_SCHEMA.names, event)) | {
        "timestamp": rng.choice(timestamp_variants)
    }
    fields |= rng.choice(
        [{}] * 12
        + [
            {"user_id": 7},
            {"USER_ID": "x"},
            {"a.b": [1]},
            {"context": {"user_id": "}"}},
        ]
    )
    selected_keys = rng.sample(list(fields), len(fields) - (rng.random() < 0.05))
    payload = json.dumps(
        {name: fields[name] for name in selected_keys}, ensure_ascii=rng.random() < 0.5
    )
    return (payload + rng.choice(["", "", "\n"])).encode()


def _generate_messages(rng, historical_events):
    hour = timedelta(hours=1)
    boundary_delays = [
        sign * (threshold + extra_micros * ONE_MICROSECOND)
        for sign in (1, -1)
        for threshold in (hour, 24 * hour)
        for extra_micros in (0, 1)
    ]
    records = []
    for event in _add_duplicates(
        rng,
        [
            _generate_event(rng, _generate_timestamp(rng, BASE_TIME, [-1, 0, 3]))
            for _ in range(700)
        ],
    ):
        delay = rng.choice([*[timedelta()] * 12, *boundary_delays, 100 * hour])
        records.append(
            (schemas.EVENT_TOPIC, event[3] + delay, _serialize_event(rng, event))
        )

    malformed_events = [
        None,
        b"\x85\xa7",
        b'{"user_id": "\xff"}',
        b"{}",
        *map(str.encode, NON_OBJECT_PAYLOADS),
    ]
    replayed_events = [
        _serialize_event(rng, event) for event in rng.sample(historical_events, 30)
    ]
    notifications = [
        (schemas.NOTIFICATION_PREFIX + email).encode()
        for email in [*EMAILS, "a@x.test"]
    ]
    malformed_notifications = [
        None,
        b"",
        b"test",
        b"new user created: x",
        schemas.NOTIFICATION_PREFIX.encode() + b"\xff",
    ]
    for topic, payloads in {
        schemas.EVENT_TOPIC: malformed_events + replayed_events,
        schemas.NOTIFICATION_TOPIC: notifications + malformed_notifications,
        "User_Events": replayed_events[:3],
    }.items():
        records += [
            (topic, _generate_timestamp(rng, BASE_TIME, [-1, 0, 3]), payload)
            for payload in payloads
        ]

    # Offsets are non-contiguous and only approximately ordered by timestamp.
    records.sort(key=lambda record: record[1] + rng.random() * hour)
    messages, offsets = [], {}
    for topic, timestamp, payload in records:
        topic_partition = (
            topic,
            rng.randrange(4 if timestamp > BASE_TIME + 24 * hour else 3),
        )
        offsets[topic_partition] = offsets.get(topic_partition, 99_950) + rng.choice(
            [1, 1, 1, 4]
        )
        messages.append(
            (
                *topic_partition,
                offsets[topic_partition],
                timestamp,
                0,
                rng.choice([None, b"", b"k"]),
                payload,
            )
        )
    return messages


def _generate_requests(rng):
    return [*(_generate_request(rng) for _ in range(80)), *NON_OBJECT_PAYLOADS, None]


def _generate_request(rng):
    invalid_values = [None, 7, 1.5, True, ["x"], {"name": "x"}]
    fields = {
        rng.choice(["name"] * 9 + ["Name"]): rng.choice(
            [*["Ann", "", "7", 'q"\\\n😀'] * 5, *invalid_values]
        ),
        rng.choice(["email"] * 9 + ["mail"]): rng.choice(
            [*EMAILS * 3, *invalid_values]
        ),
        "profile": {"email": "nested@x.test"},
    }
    return json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
