"""Catalog sync tests using synthetic records, some of them deliberately malformed."""

from tests.plans.test_catalog import make_product_row, make_csv_record
from tests.support import assert_same_rows, table
from tillhouse import schemas
from tillhouse.sources.tables import read_table
from tillhouse.streaming import catalog_sync


def test_current_rows_are_materialized_once_per_batch(
    spark, broker, output, checkpoint, monkeypatch
):
    input_files = []
    original_merge = catalog_sync._Feed.merged

    def spy_on_merge(feed, current_df, validated_df):
        input_files.extend(current_df.inputFiles())
        return original_merge(feed, current_df, validated_df)

    monkeypatch.setattr(catalog_sync._Feed, "merged", spy_on_merge)
    products_df = table(spark, [make_product_row("A")], schemas.PRODUCTS_SCHEMA)
    categories_df = table(spark, [(1, "Lamps")], schemas.CATEGORIES_SCHEMA)
    records_df = table(
        spark, [(1, make_csv_record("A", "2"))], schemas.CSV_RECORDS_SCHEMA
    )
    catalog_sync.publish_records(records_df, broker, schemas.PRODUCT_RECORD_TOPIC)
    catalog_sync.sync_dimension(
        broker, products_df, categories_df, output, checkpoint
    ).awaitTermination()

    gold_df = catalog_sync.read_synced_dimension(spark, output)
    assert_same_rows(
        gold_df.select("product_id", "price", "category"), [("A", 2.0, "Lamps")]
    )
    assert input_files and not any(output in path for path in input_files)
