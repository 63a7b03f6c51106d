import math
from collections import Counter

from tests.plans.test_catalog import make_csv_record, write_exports
from tests.support import assert_same_rows, collect_sorted_rows, sql_rows
from tillhouse.plans.profiling import samples, tables
from tillhouse.plans.profiling.exports import profile_folder
from tillhouse.schemas import CATEGORIES_SCHEMA
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.tables import load_table, load_tables, read_table
from tillhouse.sql_forms import load_sql_query


def test_profile_folder_writes_all_reports_and_sample(spark, tmp_path):
    write_exports(
        tmp_path,
        *(make_csv_record(asin) for asin in "GFEDCBA"),
        make_csv_record("A"),
        make_csv_record("NA", "N/A"),
    )
    column_profiles = profile_folder(spark, str(tmp_path))

    def read_report(name):
        return read_table(spark, str(tmp_path / "reports" / name))

    asin_profile = column_profiles.filter("column_name = 'asin'").first()
    assert (
        asin_profile.row_count,
        asin_profile.missing_count,
        asin_profile.duplicate_rows,
        asin_profile.distinct_count,
    ) == (9, 1, 1, 7)
    first_rows = (
        read_report("first_rows")
        .filter("table_name = 'products'")
        .selectExpr("position", "fields[0]")
    )
    assert_same_rows(first_rows, enumerate("GFEDC", start=1))
    assert_same_rows(read_report("links"), [("category_id", "id", 1, 1, 1.0)])
    assert ("products", "asin", 1, "A", 2) in collect_sorted_rows(
        read_report("top_values")
    )
    assert_same_rows(
        read_report("sizes").drop("table_mib"),
        [("products", 9, 11), ("categories", 4, 2)],
    )
    assert_same_rows(read_report("scorecard").drop("size_mib"), [(9, 4, 2, 2.0)])
    assert read_csv(spark, str(tmp_path / "sample" / "products.csv")).count() == 9


def test_development_sample_round_trips_through_csv(spark, awkward_dir):
    def normalize_missing(value):
        return (
            None
            if value == "" or (isinstance(value, float) and math.isnan(value))
            else value
        )

    source_rows = collect_sorted_rows(load_table(spark, awkward_dir, "products"))
    expected = [tuple(map(normalize_missing, row)) for row in source_rows]
    assert_same_rows(samples.development_sample_export(spark, awkward_dir), expected)


def test_export_sample_overwrites_output_and_keeps_all_categories(
    spark, awkward_dir, tmp_path
):
    products, categories = load_tables(spark, awkward_dir, "products", "categories")
    samples.export_sample(products, categories, str(tmp_path / "sample"))
    assert (
        samples.export_sample(products, categories, str(tmp_path / "sample"), 5).count()
        == 5
    )
    exported_categories = read_csv(
        spark, str(tmp_path / "sample" / "categories.csv"), CATEGORIES_SCHEMA
    )
    assert exported_categories.count() == categories.count()


def test_seeded_sample_preserves_event_type_distribution(spark, sample_dir):
    events = collect_sorted_rows(load_table(spark, sample_dir, "user_events"))
    sample = collect_sorted_rows(samples.seeded_sample(spark, sample_dir))
    assert len(sample) == 1_000 and not Counter(sample) - Counter(events)
    sample_counts = Counter(row[1] for row in sample)
    for event_type, row_count in Counter(row[1] for row in events).most_common(5):
        expected = 1_000 * row_count / len(events)
        assert abs(sample_counts[event_type] - expected) < 4 * math.sqrt(expected)


def test_approx_profiles_are_close_to_exact_profiles(spark, sample_dir):
    exact = {
        row[:2]: row[2]
        for row in sql_rows(sample_dir, load_sql_query("categorical_cardinality"))
    }
    estimated = {
        row[:2]: row[3]
        for row in collect_sorted_rows(
            tables.approx_column_cardinality(spark, sample_dir)
        )
    }
    assert estimated.keys() == exact.keys()
    assert all(
        math.isclose(estimated[column], exact[column], rel_tol=0.05) for column in exact
    )

    exact_modes = {
        (row[1], *row[3:])
        for row in sql_rows(sample_dir, load_sql_query("top_values"))
        if row[2] == 1
    }
    frequent_values = {
        row[:3]
        for row in collect_sorted_rows(tables.approx_frequent_values(spark, sample_dir))
    }
    assert {column for column, _, _ in exact_modes & frequent_values} == {
        "product_id",
        "user_id",
        "ip_address",
    }

    exact_medians = {
        row[0]: row[6]
        for row in sql_rows(sample_dir, load_sql_query("numeric_summary"))
    }
    approx_medians = collect_sorted_rows(
        tables.approx_numeric_quantiles(spark, sample_dir).filter("percent = 50")
    )
    assert len(approx_medians) == len(exact_medians)
    assert all(
        math.isclose(estimate, exact_medians[column], rel_tol=0.02)
        for column, _, _, estimate in approx_medians
    )


def test_profile_folder_infers_schema_for_unknown_columns(spark, tmp_path):
    (tmp_path / "products.csv").write_text("sku,cost,cat\nA,1.5,1\nB,N/A,2\n")
    (tmp_path / "categories.csv").write_text("key\n1\n")
    column_profiles = profile_folder(spark, str(tmp_path), infer=True)
    assert_same_rows(
        column_profiles.select("column_name", "data_type", "missing_count"),
        [
            ("sku", "string", 0),
            ("cost", "double", 1),
            ("cat", "bigint", 0),
            ("key", "bigint", 0),
        ],
    )
