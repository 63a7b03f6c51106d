"""Catalog tests using synthetic records, some of them deliberately malformed."""

import logging

import pytest

from tests.support import (
    assert_same_rows,
    crash_in,
    collect_sorted_rows,
    sql_rows,
    table,
)
from tillhouse.plans.catalog.changes import merge_product_export
from tillhouse.plans.catalog.dimension import build_dimension, refresh_dimension
from tillhouse.plans.catalog.exports import csv_scan, load_product_export
from tillhouse.plans.catalog.history import record_edition
from tillhouse.plans.catalog.quality import check_catalog
from tillhouse.schemas import CATEGORIES_SCHEMA, PRODUCT_EXPORT_SCHEMA, PRODUCTS_SCHEMA
from tillhouse.sources import files
from tillhouse.sources.tables import read_table
from tillhouse.sql_forms import load_sql_query


def make_csv_record(asin, price="9.5", category="1"):
    return f'{asin},"Lamp, 24""",image,page,4.5,3,{price},0.0,{category},True,50'


def make_product_row(asin, price=9.5, category=1):
    return (asin, 'Lamp, 24"', "image", "page", 4.5, 3, price, 0.0, category, True, 50)


def write_exports(folder, *records):
    (folder / "products.csv").write_text(
        "\n".join([",".join(PRODUCT_EXPORT_SCHEMA.names), *records])
    )
    (folder / "categories.csv").write_text(
        "id,category_name\n1,Lamps\n2,Old\n2,New\n,Unsorted\n"
    )
    return str(folder / "products.csv"), str(folder / "categories.csv")


def test_build_dimension_overwrites_table_and_logs_report(spark, tmp_path, caplog):
    gold_path = str(tmp_path / "gold")
    build_dimension(spark, *write_exports(tmp_path, make_csv_record("gone")), gold_path)
    export_paths = write_exports(
        tmp_path,
        make_csv_record("A"),
        make_csv_record("B", category="2"),
        make_csv_record("C", category="3"),
        make_csv_record("D", category=""),
    )
    with caplog.at_level(logging.INFO, "tillhouse"):
        dimension = build_dimension(spark, *export_paths, gold_path)

    attributes = ('Lamp, 24"', 9.5, 4.5, 3, True, 50)
    assert_same_rows(
        dimension,
        [
            ("A", *attributes, "Lamps"),
            ("B", *attributes, "Old"),
            ("B", *attributes, "New"),
        ],
    )
    assert all(
        text in caplog.text for text in ("imgUrl", "category_name", "category='Lamps'")
    )


def test_missing_export_leaves_dimension_unchanged(spark, tmp_path):
    gold_path = str(tmp_path / "gold")
    products_csv, categories_csv = write_exports(tmp_path, make_csv_record("A"))
    build_dimension(spark, products_csv, categories_csv, gold_path)
    with pytest.raises(FileNotFoundError):
        build_dimension(spark, products_csv, str(tmp_path / "absent.csv"), gold_path)
    assert read_table(spark, gold_path).count() == 1


def test_header_mismatch_is_logged_and_leaves_dimension_unchanged(
    spark, tmp_path, caplog
):
    gold_path = str(tmp_path / "gold")
    original_rows = collect_sorted_rows(
        build_dimension(
            spark, *write_exports(tmp_path, make_csv_record("A")), gold_path
        )
    )
    export_paths = write_exports(tmp_path, make_csv_record("B"))
    products_csv = tmp_path / "products.csv"
    products_csv.write_text(products_csv.read_text().replace(",price,", ",cost,"))
    assert refresh_dimension(spark, *export_paths, gold_path) == "failed"
    assert (
        collect_sorted_rows(read_table(spark, gold_path)) == original_rows
        and "header does not conform" in caplog.text
    )

    assert (
        refresh_dimension(
            spark, *write_exports(tmp_path, make_csv_record("B")), gold_path
        )
        == "replaced"
    )
    assert_same_rows(read_table(spark, gold_path).select("product_id"), [("B",)])


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    products_csv, _ = write_exports(
        tmp_path, make_csv_record("A"), make_csv_record("B", price="$1"), "C,short"
    )
    load_product_export(
        spark, products_csv, str(tmp_path / "typed"), str(tmp_path / "quarantine")
    )

    assert_same_rows(
        read_table(spark, str(tmp_path / "typed")), [make_product_row("A")]
    )
    assert_same_rows(
        read_table(spark, str(tmp_path / "quarantine")).select("raw_record", "problem"),
        [(make_csv_record("B", price="$1"), "bad_value"), ("C,short", "field_count")],
    )


def test_column_with_one_non_numeric_value_is_inferred_as_string(spark, sample_dir):
    scanned_df = csv_scan(spark, sample_dir)
    types = dict(scanned_df.dtypes)
    assert (types["price"], types["listPrice"], types["category_id"]) == (
        "string",
        "double",
        "bigint",
    )
    expected_query = f"SELECT asin, title, listprice, isbestseller FROM ({load_sql_query('exported_products')})"
    actual_df = scanned_df.select("asin", "title", "listPrice", "isBestSeller")
    assert_same_rows(actual_df, sql_rows(sample_dir, expected_query))


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    existing_rows = [
        make_product_row("A"),
        make_product_row("A", 1.0),
        make_product_row("B"),
        make_product_row("B"),
        make_product_row(None),
    ]
    export_records = [
        make_csv_record("A", "2"),
        make_csv_record("A", "3"),
        make_csv_record("A", "$4"),
        make_csv_record(""),
        make_csv_record("C"),
    ]
    catalog_path = str(tmp_path / "catalog")
    rejects_path = str(tmp_path / "rejects")
    products_csv, _ = write_exports(tmp_path, *export_records)

    def run_merge():
        initial_df = table(spark, existing_rows, PRODUCTS_SCHEMA)
        return merge_product_export(
            spark, products_csv, catalog_path, rejects_path, initial_df
        )

    with crash_in(files, "write_text"):
        run_merge()
    assert_same_rows(read_table(spark, catalog_path), existing_rows)

    for _ in range(2):
        assert_same_rows(
            run_merge(),
            [make_product_row("A", 3.0), *existing_rows[2:], make_product_row("C")],
        )
    reasons = read_table(spark, rejects_path).select("asin", "problem")
    assert_same_rows(reasons, [("A", "bad_value"), (None, "missing_id")])


def test_history_tracks_deleted_and_reinserted_product(spark, tmp_path):
    prices_by_edition = {
        1: {"A": 1.0, "B": None},
        2: {"B": None},
        3: {"A": 1.0, "B": 2.0},
    }
    for edition in (1, 2, 2, 3):
        products = table(
            spark,
            [make_product_row(*item) for item in prices_by_edition[edition].items()],
            PRODUCTS_SCHEMA,
        )
        versions = record_edition(products, str(tmp_path), edition)
    assert_same_rows(
        versions.drop("category_id"),
        [
            ("A", 1.0, "added", 1, 2),
            ("A", 1.0, "added", 3, None),
            ("B", None, "added", 1, 3),
            ("B", 2.0, "repriced", 3, None),
        ],
    )


def test_invalid_rows_are_quarantined_with_all_rule_violations(spark, tmp_path):
    products = table(
        spark,
        [make_product_row("A"), make_product_row("B", 0.0, 5), make_product_row(None)],
        PRODUCTS_SCHEMA,
    )
    violation_counts = check_catalog(
        products, table(spark, [(1, "x")], CATEGORIES_SCHEMA), str(tmp_path)
    )

    assert ("any", 2, 3) in collect_sorted_rows(violation_counts)
    assert_same_rows(
        read_table(spark, str(tmp_path)).select("asin", "broken_rules"),
        [("B", ["no_price", "unknown_category"]), (None, ["missing_id"])],
    )
