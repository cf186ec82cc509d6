"""Backfills for the streaming jobs, which replay a stored log into a landing zone as several deliveries.

The job stops after each delivery and resumes from its checkpoint. Afterwards it can run continuously on the
same landing zone with ``runner.start``. Each backfill returns the job's stored output.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewmere.config import DEFAULT_AS_OF
from viewmere.operators.batches import build_batch_predicates
from viewmere.operators.conform import Lookups
from viewmere.plans.dataset import Dataset
from viewmere.plans.lake.queries import PLAY_COLUMNS
from viewmere.streaming.attribution import (
    ClickToWatchAttribution,
    union_clicks_and_plays,
)
from viewmere.streaming.ingest import BronzeIngest, WatchDeduplicator, SilverWatchesSink
from viewmere.streaming.metrics import (
    DeliveryMonitor,
    HourlyGenreActivity,
    UserEngagement,
)
from viewmere.streaming.runner import STREAM_SCHEMAS, Inbox, Sink, backfill
from viewmere.workspace import generate_unique_path, stage

NUM_DELIVERIES = 3


def _create_landing_zone(data: Dataset, root: str, name: str) -> Inbox:
    return Inbox(data.spark, f"{root}/inbox/{name}", STREAM_SCHEMAS[name])


def _history(data: Dataset, name: str) -> list[DataFrame]:
    raw_df = data.raw(name)
    order_column = "file_id" if name == "landing_files" else "load_date"
    return [
        raw_df.filter(predicate)
        for predicate in build_batch_predicates(raw_df, order_column, NUM_DELIVERIES)
    ]


def _backfill(data: Dataset, root: str, job: Sink, name: str = "watch_history") -> None:
    landing_zone = _create_landing_zone(data, root, name)
    backfill(
        [{landing_zone: df} for df in _history(data, name)],
        landing_zone.stream,
        job,
        f"{root}/progress",
    )


def stream_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Ingest each incoming CSV file into bronze exactly once, and quarantine files that fail to load."""
    data = Dataset(spark, data_dir)
    root = out_dir or generate_unique_path(spark, "stream-bronze")
    lookups = data.lookups()
    job = BronzeIngest(
        spark,
        root,
        Lookups(stage(lookups.first_watches), stage(lookups.runtimes)),
        as_of,
    )
    _backfill(data, root, job, "landing_files")
    return job.stored_files()


def stream_silver_watches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean incoming plays, writing valid rows to silver and invalid rows to quarantine."""
    data = Dataset(spark, data_dir)
    root = out_dir or generate_unique_path(spark, "stream-silver")
    job = SilverWatchesSink(spark, root, **data.staged_dimensions())
    _backfill(data, root, job)
    return job.outcomes().select(*PLAY_COLUMNS, "completed", "outcome")


def stream_watch_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream of plays, even when duplicates arrive weeks later."""
    data = Dataset(spark, data_dir)
    root = out_dir or generate_unique_path(spark, "stream-dedup")
    job = WatchDeduplicator(spark, root)
    _backfill(data, root, job)
    return job.table.read().select(*PLAY_COLUMNS)


def stream_user_engagement_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each user's engagement KPIs from the stream of plays."""
    data = Dataset(spark, data_dir)
    root = out_dir or generate_unique_path(spark, "stream-engagement")
    job = UserEngagement(spark, root, **data.staged_dimensions())
    _backfill(data, root, job)
    return job.kpis()


def stream_hourly_genre_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate plays, minutes and completions by hour and genre for a live dashboard."""
    data = Dataset(spark, data_dir)
    root = out_dir or generate_unique_path(spark, "stream-hourly")
    job = HourlyGenreActivity(spark, root, **data.staged_dimensions())
    _backfill(data, root, job)
    return job.table.read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each daily delivery of plays and alert on missing values and duplicate rows."""
    data = Dataset(spark, data_dir)
    root = out_dir or generate_unique_path(spark, "stream-quality")
    job = DeliveryMonitor(spark, root)
    _backfill(data, root, job)
    return job.table.read().select(
        "load_date",
        "total_records",
        "worst_column",
        "missing_percentage",
        "missing_alert",
        "total_duplicates",
        "duplicate_alert",
    )


def stream_click_to_watch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match the stream of recommendation clicks to plays that follow within a week."""
    data = Dataset(spark, data_dir)
    root = out_dir or generate_unique_path(spark, "stream-attribution")
    job = ClickToWatchAttribution(spark, root)
    recommendation_zone = _create_landing_zone(data, root, "recommendation_logs")
    watch_zone = _create_landing_zone(data, root, "watch_history")
    history = zip(
        _history(data, "recommendation_logs"), _history(data, "watch_history")
    )
    deliveries = [
        {recommendation_zone: recommendations, watch_zone: watches}
        for recommendations, watches in history
    ]
    backfill(
        deliveries,
        lambda: union_clicks_and_plays(
            recommendation_zone.stream(), watch_zone.stream()
        ),
        job,
        f"{root}/progress",
    )
    return job.distinct_matches()
