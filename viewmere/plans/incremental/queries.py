"""Backfill jobs that apply historical data to an incremental table one batch at a time.

Each backfill replays one batch to simulate a scheduler retry, then returns the persisted table.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from viewmere.config import DEFAULT_AS_OF
from viewmere.functions.sql import literal
from viewmere.operators.batches import build_batch_predicates, apply_batches_with_replay
from viewmere.operators.cleaning import clean_log
from viewmere.operators.summaries import compute_retention_history
from viewmere.plans.dataset import Dataset
from viewmere.plans.incremental.tables import (
    CurrentSessions,
    DailyViewing,
    FirstSeenUsers,
    RunningContentKpis,
)
from viewmere.plans.ingest.queries import load_bronze_table
from viewmere.schemas import REVIEWS, USERS, WATCH_HISTORY
from viewmere.workspace import generate_unique_path


def silver_users_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge incoming account files into the silver users table, keeping the first-seen row per user."""
    dataset = Dataset(spark, data_dir)
    out_dir = out_dir or generate_unique_path(spark, "merged-users")
    users = FirstSeenUsers(spark, f"{out_dir}/merged_users")
    users.start_from(dataset.users)
    incoming_users = load_bronze_table(dataset, "users", out_dir)
    apply_batches_with_replay(
        build_batch_predicates(incoming_users, "file_id", batches),
        lambda predicate, batch_id: users.merge(
            incoming_users.filter(predicate), batch_id
        ),
    )
    return users.table.read().select(*USERS.checked, "file_id")


def watch_session_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the watch history into one current row per session, deduplicating redelivered plays."""
    watches = Dataset(spark, data_dir).typed("watch_history")
    sessions = CurrentSessions(
        spark, out_dir or generate_unique_path(spark, "sessions")
    )
    apply_batches_with_replay(
        build_batch_predicates(watches, "load_date", batches),
        lambda predicate, batch_id: sessions.apply(watches.filter(predicate), batch_id),
    )
    return sessions.table.read()


def content_kpis_incremental_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally update the content KPIs from batches of plays and reviews, reading each batch once."""
    dataset = Dataset(spark, data_dir)
    dimensions = dataset.staged_dimensions()
    watches, reviews = (
        clean_log(dataset.bronze(log.name), log, dimensions)
        for log in (WATCH_HISTORY, REVIEWS)
    )
    content_totals = RunningContentKpis(
        spark, out_dir or generate_unique_path(spark, "content-totals")
    )
    apply_batches_with_replay(
        build_batch_predicates(dataset.raw("watch_history"), "load_date", batches),
        lambda predicate, batch_id: content_totals.apply(
            watches.filter(predicate), reviews.filter(predicate), batch_id
        ),
    )
    return content_totals.kpis(dimensions["movies"]).select(
        "movie_id",
        "total_watches",
        "avg_duration",
        "completion_rate",
        "total_reviews",
        "avg_rating",
        "engagement_score",
        "last_load_date",
    )


def daily_watch_late_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_cutoff: date = date(2025, 12, 1),
) -> DataFrame:
    """Add plays loaded on or after ``load_cutoff`` to the stored history, refreshing only the affected days."""
    watches = Dataset(spark, data_dir).watches()
    viewing = DailyViewing(
        spark, out_dir or generate_unique_path(spark, "daily-viewing")
    )
    predicates = {
        "history": f"load_date < {literal(load_cutoff)}",
        "recent": f"load_date >= {literal(load_cutoff)}",
    }
    for batch_id in ("history", "recent", "recent"):
        viewing.apply(watches.filter(predicates[batch_id]), batch_id)
    return viewing.summary.read().selectExpr(
        "watch_day",
        "watches",
        "viewers",
        "total_minutes",
        "IF(last_delivery = 'recent', added_watches, 0) AS added_watches",
    )


def retention_monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 24,
) -> DataFrame:
    """Compute point-in-time retention summaries for the first of each month, using only data loaded by then."""
    dataset = Dataset(spark, data_dir)
    end_month = as_of.year * 12 + as_of.month - 1
    snapshot_dates = [
        date(month // 12, month % 12 + 1, 1)
        for month in range(end_month - months + 1, end_month + 1)
    ]
    return compute_retention_history(
        dataset.users, dataset.watches(joined_later="users"), snapshot_dates
    )
