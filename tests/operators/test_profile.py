import math
import random

import pandas as pd
import pytest

from tests.support import assert_same_rows, settings, table
from tillhouse.operators import profile

SCHEMA = "`a.b` double, n bigint, `odd name` string, flag boolean"
COLUMNS = ["a.b", "n", "odd name", "flag"]


@pytest.fixture(scope="module")
def mixed():
    rng = random.Random(2)
    return [
        (
            rng.choice([None, math.nan, 0.0, -0.0, rng.randint(-40, 40) / 3]),
            rng.choice([None, 1, 2, 10**12]),
            rng.choice([None, "", "a", "A", "NA"]),
            rng.choice([None, True]),
        )
        for _ in range(400)
    ]


def test_profiles_match_pandas(spark, mixed):
    df = table(spark, mixed, SCHEMA)
    pandas_df = pd.DataFrame(mixed, columns=COLUMNS)

    expected_missing = [
        (name, n, round(100 * n / len(pandas_df) + 1e-9, 1))
        for name, n in pandas_df.isna().sum().items()
    ]
    assert_same_rows(profile.count_missing(df), expected_missing)
    assert_same_rows(
        profile.count_duplicates(df), [(len(pandas_df), pandas_df.duplicated().sum())]
    )
    assert_same_rows(
        profile.count_distinct_values(df),
        [("odd name", pandas_df["odd name"].nunique())],
    )

    expected_stats = [
        (name, int(count), *rest)
        for name, count, *rest in pandas_df.describe().T.itertuples()
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(profile.describe_numbers(df), expected_stats)


def test_quartiles_are_interpolated_over_finite_values(spark):
    values = [
        (1.0, 5),
        (2.0, None),
        (3.0, None),
        (10.0, None),
        (math.inf, None),
        (-math.inf, None),
    ]
    stats_df = profile.describe_numbers(
        table(spark, values, "four double, one int, none int")
    )
    assert_same_rows(
        stats_df.select("column_name", "value_count", "p25", "p50", "p75"),
        [
            ("four", 4, 1.75, 2.5, 4.75),
            ("one", 1, 5.0, 5.0, 5.0),
            ("none", 0, None, None, None),
        ],
    )


def test_top_values_limit_drops_from_five_to_three_above_ten_distinct_values(spark):
    rows = [(str(min(n, 9)), f"{n:02}", None, "x", "x", "sixth") for n in range(11)]
    column_names = ["ten", "eleven", "blank", "fourth", "fifth", "sixth"]
    top_values_df = profile.list_top_values(
        table(spark, rows, ", ".join(f"{n} string" for n in column_names))
    )
    assert_same_rows(
        top_values_df,
        [("ten", 1, "9", 2), *(("ten", n + 2, str(n), 1) for n in range(4))]
        + [("eleven", n + 1, f"{n:02}", 1) for n in range(3)]
        + [("fourth", 1, "x", 11), ("fifth", 1, "x", 11)],
    )


def test_profiles_empty_table(spark):
    empty_df = table(spark, [], "cat_id int, name string")
    assert_same_rows(
        profile.measure_columns(empty_df),
        [("cat_id", 1, "int", 0, 2, 0, 0, 0.0), ("name", 2, "string", 0, 2, 0, 0, 0.0)],
    )
    assert_same_rows(profile.count_duplicates(empty_df), [(0, 0)])
    assert_same_rows(profile.count_distinct_values(empty_df), [("name", 0)])
    assert_same_rows(
        profile.score_dataset(profile.measure_columns(empty_df)), [(0.0, 0, 2, 0, None)]
    )
    links_df = profile.find_links(empty_df, table(spark, [(1,)], "id bigint"), "CAT")
    assert_same_rows(links_df, [("cat_id", "id", 0, 0, None)])


def test_reports_are_empty_without_applicable_columns(spark):
    flags_df = table(spark, [(True,)], "flag boolean")
    reports = [
        profile.describe_numbers,
        profile.count_distinct_values,
        profile.list_top_values,
    ]
    assert [report(flags_df).count() for report in reports] == [0, 0, 0]
    assert profile.find_links(flags_df, flags_df, "flag").count() == 0
