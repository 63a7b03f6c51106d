"""Streaming top-k products by view count over sliding one-day windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import DAY, HOUR, to_micros, time_bucket
from tillhouse.functions.values import floor_div
from tillhouse.operators.joins import filter_not_null
from tillhouse.operators.ordering import top_k
from tillhouse.schemas import VIEW
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import load_table
from tillhouse.streaming.running import for_each_batch, replay_rows
from tillhouse.streaming.state import ROCKSDB_STATE_STORE_CONF

_RANKINGS_SCHEMA = "window_start timestamp, rank int, product_id string, views bigint"
_SLIDE = 6 * HOUR
_WINDOWS_PER_DAY = DAY // _SLIDE


def track_trending(
    event_stream: DataFrame,
    output: str,
    checkpoint: str,
    count: int = 10,
    table_format: str = "parquet",
    follow: bool = False,
) -> StreamingQuery:
    """Maintain the most viewed products per 24-hour window (6-hour slide), including late views.

    Counts only increase, so a window's new top-k comes from its previous top-k and the products
    updated in the batch. Work per batch is therefore independent of a window's product count.
    """
    spark = event_stream.sparkSession
    rankings_table = _rankings_table(spark, output, table_format)

    def get_top_products(view_counts: DataFrame) -> DataFrame:
        return top_k(
            view_counts, ["window_start"], [F.desc("views"), "product_id"], count
        )

    def upsert_rankings(batch_df: DataFrame, batch_id: int) -> None:
        batch_top_k = materialize(get_top_products(batch_df), spark)
        stored_top_k = rankings_table.read().join(
            batch_top_k, "window_start", "left_semi"
        )
        by_product = batch_top_k.unionByName(stored_top_k).groupBy(
            "window_start", "product_id"
        )
        rankings_table.upsert(
            get_top_products(by_product.agg(F.max("views").alias("views"))), batch_id
        )

    views = filter_not_null(event_stream, "product_id", "event_time").filter(
        F.col("event_type") == VIEW
    )
    return for_each_batch(
        _count_views_by_window(views),
        upsert_rankings,
        checkpoint,
        follow,
        ROCKSDB_STATE_STORE_CONF,
    )


def read_trending(spark: SparkSession, output: str) -> DataFrame:
    """Return the current product ranking for each window."""
    return _rankings_table(spark, output).read()


def _count_views_by_window(views: DataFrame) -> DataFrame:
    """Return the running ``views`` count per ``window_start`` and ``product_id``.

    Each state row costs a lookup and a write, so windows starting on the same day share one row per
    product. A view then updates one or two rows instead of four.
    """
    # Windows are indexed from the epoch. A view falls in its latest window and the three before it.
    latest_window = F.col("latest")
    earliest_window = latest_window - (_WINDOWS_PER_DAY - 1)
    days = F.sequence(
        floor_div(earliest_window, _WINDOWS_PER_DAY),
        floor_div(latest_window, _WINDOWS_PER_DAY),
    )
    bucketed = views.select(
        "product_id", time_bucket("event_time", _SLIDE).alias("latest")
    )
    count_exprs, stack_args = [], []
    for offset in range(_WINDOWS_PER_DAY):
        window_index = F.col("day") * _WINDOWS_PER_DAY + offset
        count_exprs.append(
            F.count_if(window_index.between(earliest_window, latest_window)).alias(
                f"views_{offset}"
            )
        )
        stack_args += [
            F.timestamp_micros(window_index * to_micros(_SLIDE)),
            f"views_{offset}",
        ]
    by_day = (
        bucketed.withColumn("day", F.explode(days))
        .groupBy("day", "product_id")
        .agg(*count_exprs)
    )
    unpivot_expr = F.stack(F.lit(_WINDOWS_PER_DAY), *stack_args).alias(
        "window_start", "views"
    )
    return by_day.select("product_id", unpivot_expr).filter(F.col("views") > 0)


def _rankings_table(
    spark: SparkSession, output: str, table_format: str | None = None
) -> KeyedTable:
    return KeyedTable(
        spark, output, _RANKINGS_SCHEMA, ["window_start", "rank"], table_format
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event history and return the product rankings."""
    output = create_scratch_folder(spark, "trending")
    replay_rows(load_table(spark, data_dir, "user_events"), track_trending, output)
    return read_trending(spark, output)
