from unittest.mock import MagicMock

from tests.support import assert_same_rows, timestamp_at, collect_sorted_rows, table
from tillhouse.schemas import MESSAGES_SCHEMA
from tillhouse.sources.broker import FolderBroker, KafkaBroker, from_kafka, open_broker


def test_publish_appends_to_partition_with_increasing_offsets(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    for topic, payloads in [("one", ["a", "é"]), ("other", ["x"]), ("one", ["a"])]:
        broker.publish(table(spark, zip(payloads), "text string").coalesce(1), topic)
    messages_df = broker.read("one").select(
        "msg_offset", "msg_partition", "msg_key", "msg_value"
    )
    offsets, *other_columns = zip(*messages_df.orderBy("msg_offset").collect())
    assert len(set(offsets)) == 3
    assert list(zip(*other_columns)) == [
        (0, None, b"a"),
        (0, None, "é".encode()),
        (0, None, b"a"),
    ]


def test_publish_does_not_read_topic(spark, tmp_path):
    # Deliberately corrupt, so any attempt to read this file fails.
    (tmp_path / "earlier.parquet").write_text("not Parquet")
    FolderBroker(spark, str(tmp_path)).publish(spark.sql("SELECT 'a'"), "one")
    assert spark.read.parquet(str(tmp_path / "published-1")).count() == 1


def test_parallel_publish_assigns_unique_offsets_per_partition(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path))
    for num_partitions in (3, 5):
        broker.publish(
            spark.range(100, numPartitions=num_partitions).selectExpr("string(id)"),
            "one",
        )
    assert (
        len(
            set(
                collect_sorted_rows(
                    broker.read("one").select("msg_partition", "msg_offset")
                )
            )
        )
        == 200
    )


def test_open_broker_selects_implementation_from_location(spark):
    assert open_broker(spark, "kafka://a:1,b:2") == KafkaBroker(spark, "a:1,b:2")
    assert open_broker(spark, "topics") == FolderBroker(spark, "topics")


def test_from_kafka_maps_records_to_messages_schema(spark):
    kafka_df = table(
        spark,
        [(b"k", b"v", "one", 2, 3, timestamp_at(), 0)],
        "key binary, value binary, topic string, partition int, offset bigint,"
        " timestamp timestamp, timestampType int",
    )
    assert from_kafka(kafka_df).schema == MESSAGES_SCHEMA
    assert_same_rows(
        from_kafka(kafka_df), [("one", 2, 3, timestamp_at(), 0, b"k", b"v")]
    )


def test_kafka_subscription_sets_starting_offsets():
    session = MagicMock()
    options = session.readStream.format.return_value.options
    broker = KafkaBroker(session, "a:1")

    broker.subscribe("one")
    assert options.call_args.kwargs["startingOffsets"] == "earliest"
    broker.subscribe_from_latest("one", "checkpoint")
    assert options.call_args.kwargs["startingOffsets"] == "latest"
    assert options.call_args.kwargs["subscribe"] == "one"
    assert options.call_args.kwargs["kafka.bootstrap.servers"] == "a:1"
