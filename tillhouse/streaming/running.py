"""Helpers for starting streaming queries and replaying a data directory through them.

A job processes the available data and stops, or runs continuously if ``follow`` is set. Either way
it returns the started query, and the next run resumes from its checkpoint.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.schemas import EVENT_TOPIC
from tillhouse.session import SHUFFLE_PARTITIONS, is_single_node, shuffle_partitions
from tillhouse.sources.broker import FolderBroker, filter_by_topic
from tillhouse.sources.replay import replay_in_order
from tillhouse.sources.scratch import create_scratch_folder, short_lived_scratch
from tillhouse.sources.tables import load_for_parsing, stream_table
from tillhouse.streaming.state import ROCKSDB_STATE_STORE_CONF

# No-data micro-batches emit nothing in update mode; state eviction can wait until data arrives.
_DISABLE_NO_DATA_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}


def append_stream(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    follow: bool = False,
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each row of the stream to a table exactly once. This must be its only writer."""
    writer = stream.writeStream.format(table_format).option("path", output)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start_query(stream.sparkSession, writer, checkpoint, follow, None)


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    follow: bool = False,
    settings: Mapping[str, str] | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch, with at-least-once semantics.

    A batch contains new and updated rows, or only finalized rows if ``output_mode`` is append.
    """
    spark = stream.sparkSession

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            batch_handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        handle_with_cleanup
    )
    no_data_conf = _DISABLE_NO_DATA_BATCHES_CONF if output_mode == "update" else {}
    return _start_query(
        spark, writer, checkpoint, follow, {**no_data_conf, **(settings or {})}
    )


def replay_topics(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *job_args: object,
    topic: str | None = EVENT_TOPIC,
) -> str:
    """Run ``job(broker, *job_args, checkpoint)`` over one or all retained topics, in time order.

    Messages are replayed in chunks of bounded size. The job is restarted for each chunk and
    processes it as one micro-batch, which preserves ordering. Returns the checkpoint path.
    """
    work_dir = create_scratch_folder(spark, "stream")
    broker = FolderBroker(spark, f"{work_dir}/topics", None)
    checkpoint = f"{work_dir}/checkpoint"
    messages = load_for_parsing(spark, data_dir, "topic_messages")
    messages = filter_by_topic(messages, topic) if topic else messages
    for _ in replay_in_order(messages, broker.folder, F.unix_micros("msg_timestamp")):
        job(broker, *job_args, checkpoint).awaitTermination()
    return checkpoint


def replay_rows(
    df: DataFrame,
    job: Callable[..., StreamingQuery],
    *job_args: object,
    order_by: str | None = None,
) -> None:
    """Replay ``df`` in chunks, running ``job(stream, *job_args, checkpoint)`` once per chunk."""
    spark = df.sparkSession
    work_dir = create_scratch_folder(spark, "stream")
    for _ in replay_in_order(
        df, f"{work_dir}/inbox", F.col(order_by) if order_by else None
    ):
        stream = stream_table(spark, f"{work_dir}/inbox", df.schema, None)
        job(stream, *job_args, f"{work_dir}/checkpoint").awaitTermination()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    follow: bool,
    settings: Mapping[str, str] | None,
) -> StreamingQuery:
    if not follow:
        writer = writer.trigger(availableNow=True)
    defaults = {SHUFFLE_PARTITIONS: str(shuffle_partitions(spark))}
    if not is_single_node(spark):
        defaults |= ROCKSDB_STATE_STORE_CONF
    # A query copies the session config on start, so the settings can be reverted afterwards.
    with _session_defaults(spark, {**defaults, **(settings or {})}):
        return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set in the session config."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
