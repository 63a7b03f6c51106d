from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tests.support import assert_same_rows, timestamp_at, table
from tillhouse.functions import dates
from tillhouse.functions.values import floor_div


def test_days_and_weeks_use_utc_regardless_of_session_time_zone(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc)
    expected = [
        (timestamp_at(), date(2024, 3, 1), date(2024, 2, 26), timestamp_at()),
        (
            timestamp_at(microseconds=-1),
            date(2024, 2, 29),
            date(2024, 2, 26),
            timestamp_at(hours=-1),
        ),
        (
            timestamp_at(days=3, minutes=59),
            date(2024, 3, 4),
            date(2024, 3, 4),
            timestamp_at(days=3),
        ),
        (
            before_epoch,
            date(1969, 12, 31),
            date(1969, 12, 29),
            before_epoch.replace(minute=0, second=0, microsecond=0),
        ),
        (None, None, None, None),
    ]
    timestamps_df = table(spark, expected, "time timestamp")
    day = dates.utc_date("time")
    result_df = timestamps_df.select(
        "time", day, dates.week_start(day), dates.time_bucket_start("time", dates.HOUR)
    )
    assert_same_rows(result_df, expected)


def test_time_range_is_half_open_and_treats_naive_datetimes_as_utc(spark):
    timestamps_df = table(
        spark,
        [(timestamp_at(microseconds=-1),), (timestamp_at(),), (timestamp_at(days=1),)],
        "time timestamp",
    )
    filtered_df = timestamps_df.filter(
        dates.in_time_range("time", datetime(2024, 3, 1), datetime(2024, 3, 2))
    )
    assert_same_rows(filtered_df, [(timestamp_at(),)])


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    numbers = [2**63 - 1, -7, -10, 0, 9]
    result_df = table(spark, zip(numbers), "n bigint").select(
        "n", floor_div(F.col("n"), 10)
    )
    assert_same_rows(result_df, [(n, n // 10) for n in numbers])
