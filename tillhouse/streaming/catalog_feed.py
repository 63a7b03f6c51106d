"""Product catalog feed over a JSON topic, for consumers that cannot read the data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from tillhouse.functions.values import finite_or_null
from tillhouse.plans.events.decoding import decode_messages
from tillhouse.schemas import PRODUCT_TOPIC, PRODUCTS_SCHEMA
from tillhouse.sources.broker import Broker, FolderBroker
from tillhouse.sources.replay import replay_in_order
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import load_table, read_table
from tillhouse.streaming.running import append_stream


def publish_products(products: DataFrame, broker: Broker) -> None:
    """Publish each product row as a JSON object. JSON has no NaN or infinity; they become null."""
    sanitized_doubles = {
        field.name: finite_or_null(field.name)
        for field in PRODUCTS_SCHEMA
        if field.dataType == DoubleType()
    }
    payload = F.to_json(F.struct(*PRODUCTS_SCHEMA.names), {"ignoreNullFields": "false"})
    broker.publish(
        products.withColumns(sanitized_doubles).select(payload), PRODUCT_TOPIC
    )


def ingest_products(
    broker: Broker,
    output: str,
    checkpoint: str,
    table_format: str = "parquet",
    follow: bool = False,
) -> StreamingQuery:
    """Append one row per message from the product topic to the table at ``output``."""
    products = decode_messages(broker.subscribe(PRODUCT_TOPIC), PRODUCTS_SCHEMA)
    return append_stream(products, output, checkpoint, follow, table_format)


def catalog_topic_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after a round trip through a topic, restarting the consumer halfway."""
    work_dir = create_scratch_folder(spark, "stream")
    output = create_scratch_folder(spark, "products")
    broker = FolderBroker(spark, f"{work_dir}/topics")
    for batch_path in replay_in_order(
        load_table(spark, data_dir, "products"), f"{work_dir}/outbox"
    ):
        publish_products(read_table(spark, batch_path, PRODUCTS_SCHEMA), broker)
        ingest_products(broker, output, f"{work_dir}/checkpoint").awaitTermination()
    return read_table(spark, output, PRODUCTS_SCHEMA)
