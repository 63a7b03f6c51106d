"""Command-line interface with one subcommand per job and options derived from its parameters.

Pass tables as paths, brokers as ``kafka://host:port`` or a directory, timestamps as ISO 8601
strings, durations in seconds and configuration objects as JSON.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import datetime, timedelta
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import correlation, profile, sampling, sketches
from tillhouse.plans.behaviour import (
    activity,
    conversion,
    engagement,
    features,
    view_features,
)
from tillhouse.plans.behaviour import categories as category_reports
from tillhouse.plans.behaviour import sessions as visits
from tillhouse.plans.catalog import (
    categories,
    changes,
    dimension,
    exports,
    history,
    quality,
)
from tillhouse.plans.events import (
    compaction,
    consumers,
    enrichment,
    event_table,
    silver,
    topic_health,
)
from tillhouse.plans.events.decoding import as_history
from tillhouse.plans.graphs import browsing, identity
from tillhouse.plans.models import (
    best_sellers,
    demand,
    prices,
    propensity,
    segments,
    title_categories,
)
from tillhouse.plans.profiling import exports as export_profiles
from tillhouse.plans.profiling import samples
from tillhouse.plans.recommendations import (
    baskets,
    evaluation,
    item_based,
    personalized,
    popularity,
    product_vectors,
    similar_titles,
)
from tillhouse.plans.users import lookalikes, notices, registration, storage, validation
from tillhouse.schemas import SIGNUP_REQUESTS_SCHEMA
from tillhouse.session import build_session
from tillhouse.sources import files
from tillhouse.sources.broker import Broker, open_broker
from tillhouse.sources.tables import (
    list_superseded,
    overwrite_table,
    read_table,
    stream_table,
)
from tillhouse.streaming import (
    accounts,
    bursts,
    carts,
    catalog_feed,
    catalog_sync,
    ingestion,
    lateness,
    maintenance,
    recommendations,
    revenue,
    screening,
    sessions,
    traffic,
    trending,
)

JOBS: tuple[Callable[..., Any], ...] = (
    # Catalog
    dimension.build_dimension,
    dimension.refresh_dimension,
    dimension.audit_join,
    exports.load_product_export,
    changes.merge_product_export,
    changes.list_changes,
    changes.measure_drift,
    history.record_edition,
    quality.check_catalog,
    categories.summarize_categories,
    categories.rank_best_selling,
    catalog_feed.publish_products,
    catalog_feed.ingest_products,
    catalog_sync.publish_records,
    catalog_sync.sync_dimension,
    catalog_sync.read_synced_dimension,
    # Profiling
    export_profiles.profile_folder,
    export_profiles.profile_exports,
    export_profiles.profile_unknown_export,
    export_profiles.preview_exports,
    export_profiles.infer_export_types,
    samples.export_sample,
    sampling.sample_rows,
    profile.measure_columns,
    profile.count_missing,
    profile.count_duplicates,
    profile.describe_numbers,
    profile.count_distinct_values,
    profile.list_top_values,
    profile.find_links,
    correlation.correlate_columns,
    sketches.estimate_cardinalities,
    sketches.estimate_quantiles,
    sketches.estimate_frequent_values,
    # Events
    ingestion.archive_messages,
    ingestion.ingest_events,
    screening.quarantine_events,
    screening.deduplicate_events,
    topic_health.discover_fields,
    topic_health.audit_partitions,
    topic_health.measure_delays,
    consumers.measure_lag,
    lateness.read_late_messages,
    silver.clean_events,
    silver.backfill_events,
    compaction.compact_events,
    maintenance.maintain_silver,
    event_table.read_events,
    list_superseded,
    enrichment.enrich_events,
    # Users
    validation.explain_errors,
    registration.register_users,
    accounts.register_continuously,
    accounts.consume_notices,
    notices.reconcile_notices,
    storage.store_users,
    lookalikes.find_lookalikes,
    # Behaviour
    activity.count_active_users,
    activity.measure_retention,
    visits.cut_sessions,
    conversion.measure_funnel,
    conversion.measure_abandonment,
    conversion.attribute_purchases,
    engagement.update_engagement,
    category_reports.roll_up_revenue,
    category_reports.sketch_daily_visitors,
    category_reports.estimate_weekly_reach,
    features.build_user_features,
    view_features.build_view_features,
    # Streaming tables
    revenue.run_lakehouse,
    traffic.count_traffic,
    trending.track_trending,
    sessions.track_sessions,
    carts.track_carts,
    carts.match_conversions,
    bursts.detect_bursts,
    recommendations.refresh_recommendations,
    revenue.read_revenue,
    traffic.read_traffic,
    traffic.untimely_messages,
    trending.read_trending,
    sessions.read_sessions,
    carts.read_carts,
    carts.read_conversions,
    bursts.read_bursts,
    recommendations.read_recommendations,
    # Graphs
    browsing.rank_next_products,
    browsing.score_products,
    browsing.group_browsed_products,
    identity.group_variants,
    identity.cluster_visitors,
    # Recommendations
    baskets.rank_basket_partners,
    baskets.mine_rules,
    item_based.recommend_by_purchases,
    popularity.recommend_by_category,
    evaluation.evaluate_popularity,
    similar_titles.match_titles,
    product_vectors.find_similar_products,
    personalized.recommend_by_taste,
    personalized.retrain_recommender,
    personalized.serve_recommendations,
    # Models
    title_categories.suggest_categories,
    best_sellers.predict_best_sellers,
    prices.predict_prices,
    propensity.predict_purchases,
    segments.segment_users,
    segments.assign_segments,
    demand.forecast_demand,
)

# Names of event table parameters, which also accept the silver table written by ingestion.
_EVENT_TABLES = ("events", "load", "history")

_PARSERS: dict[Any, Callable[[str], Any]] = {
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}


def build_parser(jobs: Sequence[Callable[..., Any]] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            if parameter.annotation is not SparkSession:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_option_kwargs(parameter),
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save-to", help="write the result here instead of showing it"
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Sequence[Callable[..., Any]] = JOBS,
) -> int:
    """Run one job and return the exit status."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark_conf = dict(setting.partition("=")[::2] for setting in args.conf)
    spark = spark or build_session(
        f"tillhouse {args.job.__name__}", args.master, spark_conf
    )

    parameters = inspect.signature(args.job).parameters
    try:
        result = args.job(
            **{
                name: _resolve_argument(spark, parameter, getattr(args, name, None))
                for name, parameter in parameters.items()
            }
        )
    except FileNotFoundError as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.save_to:
        overwrite_table(result, args.save_to)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif result is not None:
        print(result)
    return 0


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Sequence:
        kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
    elif is_dataclass(param_type):
        kwargs = {"type": lambda text: param_type(**json.loads(text))}
    else:
        kwargs = {"type": _PARSERS.get(param_type, str)}
    if parameter.default is inspect.Parameter.empty:
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, value: Any
) -> Any:
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is Broker:
        return open_broker(spark, value)
    if parameter.name == "event_stream":
        return ingestion.open_event_stream(spark, value)
    if parameter.name == "request_stream":
        return stream_table(spark, value, SIGNUP_REQUESTS_SCHEMA)
    if value is not None and parameter.annotation in (DataFrame, DataFrame | None):
        if not files.exists(spark, value):
            raise FileNotFoundError(f"input table is missing: {value}")
        df = read_table(spark, value)
        return as_history(df) if parameter.name in _EVENT_TABLES else df
    return value
