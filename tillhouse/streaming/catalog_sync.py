"""Incremental updates to the gold product dimension from the product and category record topics."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.values import null_as_false
from tillhouse.operators.joins import skew_join
from tillhouse.operators.reshape import union_all
from tillhouse.plans.catalog.dimension import join_categories
from tillhouse.plans.events.decoding import decode_messages
from tillhouse.schemas import (
    CATEGORIES_SCHEMA,
    CATEGORY_RECORD_TOPIC,
    CSV_RECORDS_SCHEMA,
    PRODUCT_RECORD_TOPIC,
    PRODUCTS_SCHEMA,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.broker import Broker, FolderBroker, filter_by_topic
from tillhouse.sources.csv_files import parse_records
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.replay import replay_batches
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import (
    load_for_parsing,
    load_tables,
    open_table,
    read_table,
)
from tillhouse.streaming.running import for_each_batch

_GOLD_SCHEMA = (
    "product_id string, title string, price double, stars double, reviews bigint,"
    " isBestSeller boolean, boughtInLastMonth bigint, category string"
)
_REJECTS_SCHEMA = "topic string, record_no bigint, record_text string, reason string"

# Uniquely identifies and orders a feed's rows. Initial rows sort before streamed records.
_VERSION_TYPE = "struct<is_record: boolean, number: bigint>"


@dataclass(frozen=True)
class _Feed:
    """A CSV export's topic. Rows have a ``version`` column and, within a batch, a ``change`` column."""

    topic: str
    schema: StructType
    key: str
    version: str
    change: str

    def table(self, spark: SparkSession, output: str, table_format: str) -> KeyedTable:
        schema = f"{self.schema.toDDL()}, {self.version} {_VERSION_TYPE}"
        return KeyedTable(
            spark, f"{output}/{self.topic}", schema, [self.version], table_format
        )

    def screened(self, messages: DataFrame) -> DataFrame:
        """Parse and validate this topic's records, setting a rejection ``reason`` on invalid ones."""
        records = decode_messages(
            filter_by_topic(messages, self.topic), CSV_RECORDS_SCHEMA
        )
        parsed_df = parse_records(records, self.schema, keep=["record_text"])
        reason = F.coalesce("problem", F.when(F.col(self.key).isNull(), "missing_id"))
        return parsed_df.withColumns({"topic": F.lit(self.topic), "reason": reason})

    def merged(self, current_df: DataFrame, validated_df: DataFrame) -> DataFrame:
        """Return current and newer rows with a change flag: 1 inserted, -1 deleted, 0 unchanged."""
        version = (
            F.struct(F.lit(True), "record_no").cast(_VERSION_TYPE).alias(self.version)
        )
        accepted_df = validated_df.filter(F.col("reason").isNull()).select(
            *self.schema.names, version
        )
        latest_row = F.max_by(F.struct("*"), self.version).alias("row")
        latest_df = accepted_df.groupBy(self.key).agg(latest_row).select("row.*")

        matched_df = skew_join(
            current_df, latest_df.select(self.key), [self.key], "left_semi"
        )
        current_versions = matched_df.groupBy(self.key).agg(
            F.max(self.version).alias("held")
        )
        is_stale = null_as_false(F.col(self.version) <= F.col("held"))
        updates = materialize(
            latest_df.join(current_versions, self.key, "left")
            .filter(~is_stale)
            .drop("held")
        )
        delete_markers = updates.select(self.key, F.lit(-1).alias(self.change))
        flagged_df = skew_join(current_df, delete_markers, [self.key], "left").fillna(
            0, [self.change]
        )
        return flagged_df.unionByName(updates.withColumn(self.change, F.lit(1)))


_PRODUCTS = _Feed(
    PRODUCT_RECORD_TOPIC, PRODUCTS_SCHEMA, "asin", "product_version", "product_change"
)
_CATEGORIES = _Feed(
    CATEGORY_RECORD_TOPIC,
    CATEGORIES_SCHEMA,
    "id",
    "category_version",
    "category_change",
)
_FEEDS = (_PRODUCTS, _CATEGORIES)


def publish_records(records: DataFrame, broker: Broker, topic: str) -> None:
    """Publish each export record as a JSON message with its ``record_no`` and ``record_text``."""
    broker.publish(
        records.select(F.to_json(F.struct(*CSV_RECORDS_SCHEMA.names))), topic
    )


def sync_dimension(
    broker: Broker,
    products: DataFrame,
    categories: DataFrame,
    output: str,
    checkpoint: str,
    table_format: str = "parquet",
    follow: bool = False,
) -> StreamingQuery:
    """Seed the dimension from ``products`` and ``categories``, then apply updates from both topics.

    The valid record with the highest ``record_no`` replaces all rows with its key, regardless of
    arrival order. ``output`` contains the ``dimension`` table, a table of current rows per topic and
    the ``rejects`` table. Each micro-batch writes only changed rows.
    """
    spark = broker.spark
    gold_table = _dimension_table(spark, output, table_format)
    rejects_table = open_table(
        spark, f"{output}/rejects", _REJECTS_SCHEMA, table_format
    )
    feed_tables = {
        feed.topic: feed.table(spark, output, table_format) for feed in _FEEDS
    }
    initial_version = F.struct(F.lit(False), F.monotonically_increasing_id()).cast(
        _VERSION_TYPE
    )
    for feed, df in zip(_FEEDS, (products, categories)):
        feed_tables[feed.topic].start_with(df.withColumn(feed.version, initial_version))
    gold_table.start_with(
        join_categories(*(t.read() for t in feed_tables.values()), [_PRODUCTS.version])
    )

    def validate_and_merge(
        feed: _Feed, batch_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        validated_df = materialize(feed.screened(batch_df), spark)
        # Materialize the current rows: they are used three times and need a shuffle to resolve.
        return validated_df, feed.merged(
            materialize(feed_tables[feed.topic].read()), validated_df
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        tasks = (partial(validate_and_merge, feed, batch_df) for feed in _FEEDS)
        validated_dfs, merged_dfs = zip(*run_concurrently(spark, *tasks))
        all_records = union_all(
            df.select(*rejects_table.schema.names) for df in validated_dfs
        )
        rejects_table.append(all_records.filter(F.col("reason").isNotNull()), batch_id)

        # An inserted row joined to a deleted row was never in the dimension; their flags sum to 0.
        change = F.col(_PRODUCTS.change) + F.col(_CATEGORIES.change)
        joined_df = join_categories(*merged_dfs, [_PRODUCTS.version, _PRODUCTS.change])
        gold_table.upsert(joined_df.filter(change != 0), batch_id, delete_if=change < 0)
        # Update the feed tables last: until they commit the batch, a retry computes the same changes.
        for feed, df in zip(_FEEDS, merged_dfs):
            change = F.col(feed.change)
            feed_tables[feed.topic].upsert(
                df.filter(change != 0), batch_id, delete_if=change < 0
            )

    messages = union_all(broker.subscribe(feed.topic) for feed in _FEEDS)
    return for_each_batch(messages, upsert_batch, checkpoint, follow)


def read_synced_dimension(spark: SparkSession, output: str) -> DataFrame:
    """Return the current rows of the dimension maintained by ``sync_dimension``."""
    return (
        _dimension_table(spark, output).read().drop(*(feed.version for feed in _FEEDS))
    )


def _dimension_table(
    spark: SparkSession, output: str, table_format: str | None = None
) -> KeyedTable:
    keys = [feed.version for feed in _FEEDS]
    schema = ", ".join([_GOLD_SCHEMA, *(f"{key} {_VERSION_TYPE}" for key in keys)])
    return KeyedTable(spark, f"{output}/dimension", schema, keys, table_format)


def stream_catalog_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both exports out of order on top of the stored catalog and return the dimension."""
    work_dir = create_scratch_folder(spark, "catalog-sync")
    broker = FolderBroker(spark, f"{work_dir}/topics")
    initial_dfs = load_tables(spark, data_dir, "products", "categories")
    batch_index = F.pmod("record_no", F.lit(2))
    feed_batches = (
        replay_batches(
            load_for_parsing(spark, data_dir, name),
            f"{work_dir}/{name}",
            batch_index,
            2,
        )
        for name in ("product_csv", "category_csv")
    )
    for batch_paths in zip(*feed_batches):
        for feed, batch_path in zip(_FEEDS, batch_paths):
            publish_records(
                read_table(spark, batch_path, CSV_RECORDS_SCHEMA), broker, feed.topic
            )
        sync_dimension(
            broker, *initial_dfs, f"{work_dir}/gold", f"{work_dir}/checkpoint"
        ).awaitTermination()
    return read_synced_dimension(spark, f"{work_dir}/gold")
