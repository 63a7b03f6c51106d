"""Schemas and constants for the shop's exports, topics and tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Topic names, and the prefix before the email in a new-user notification.
EVENT_TOPIC = "user_events"
NOTIFICATION_TOPIC = "user-topic"
PRODUCT_TOPIC = "products"
PRODUCT_RECORD_TOPIC = "product_records"
CATEGORY_RECORD_TOPIC = "category_records"
NOTIFICATION_PREFIX = "New user created: "

# Values of event_type.
VIEW = "view"
SEARCH = "search"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The product CSV export. Column names and order match its header.
PRODUCT_EXPORT_SCHEMA = _build_schema(
    asin=StringType(),
    title=StringType(),
    imgUrl=StringType(),
    productURL=StringType(),
    stars=DoubleType(),
    reviews=LongType(),
    price=DoubleType(),
    listPrice=DoubleType(),
    category_id=LongType(),
    isBestSeller=BooleanType(),
    boughtInLastMonth=LongType(),
)

# The catalog table in the data lake: the export schema with lowercase column names.
PRODUCTS_SCHEMA = _build_schema(
    **{field.name.lower(): field.dataType for field in PRODUCT_EXPORT_SCHEMA}
)

CATEGORIES_SCHEMA = _build_schema(id=LongType(), category_name=StringType())

# A raw CSV export stored as a table, one row per data record.
CSV_RECORDS_SCHEMA = _build_schema(record_no=LongType(), record_text=StringType())

# A broker message with its metadata.
MESSAGES_SCHEMA = _build_schema(
    topic=StringType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_timestamp=TimestampType(),
    msg_timestamp_type=IntegerType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

BRONZE_SCHEMA = StructType([*MESSAGES_SCHEMA, StructField("ingest_date", DateType())])

# The JSON payload of a message on the event topic.
EVENT_PAYLOAD_SCHEMA = _build_schema(
    user_id=StringType(),
    event_type=StringType(),
    product_id=StringType(),
    timestamp=TimestampType(),
    ip_address=StringType(),
)

# The event history table, with the payload's timestamp renamed to event_time.
EVENTS_SCHEMA = _build_schema(
    user_id=StringType(),
    event_type=StringType(),
    product_id=StringType(),
    event_time=TimestampType(),
    ip_address=StringType(),
)

USERS_SCHEMA = _build_schema(id=LongType(), name=StringType(), email=StringType())

SIGNUP_REQUESTS_SCHEMA = _build_schema(
    request_seq=LongType(), received_at=TimestampType(), request_body=StringType()
)

# Consumer offsets committed by streaming jobs.
CONSUMER_OFFSETS_SCHEMA = _build_schema(
    commit_seq=LongType(),
    group_id=StringType(),
    topic=StringType(),
    msg_partition=IntegerType(),
    next_offset=LongType(),
    committed_at=TimestampType(),
)

# Schemas of the standard tables in a data directory, keyed by table name.
TABLE_SCHEMAS = {
    "product_csv": CSV_RECORDS_SCHEMA,
    "category_csv": CSV_RECORDS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "categories": CATEGORIES_SCHEMA,
    "topic_messages": MESSAGES_SCHEMA,
    "user_events": EVENTS_SCHEMA,
    "users": USERS_SCHEMA,
    "signup_requests": SIGNUP_REQUESTS_SCHEMA,
    "consumer_offsets": CONSUMER_OFFSETS_SCHEMA,
}
