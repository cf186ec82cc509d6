"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from tests.support.compare import get_physical_plan
from tests.support.event_log import EventLog
from viewmere.config import DEFAULT_AS_OF
from viewmere.operators import kpis, profiling
from viewmere.plans.analytics.queries import cohort_retention
from viewmere.plans.dataset import Dataset
from viewmere.plans.features.queries import user_activity_features
from viewmere.schemas import USERS
from viewmere.sources.batch_tables import TotalsTable
from viewmere.sources.report_store import ReportStore


def parse_scans(plan: str, table: str) -> list[tuple[str, set[str]]]:
    """Return the pushed filters and columns read for each scan of a table in a formatted plan."""
    matches = re.findall(
        rf"/{table}\.parquet\]\n(?:PushedFilters: (.*)\n)?ReadSchema: struct<(.*)>",
        plan,
    )
    return [
        (filters, set(re.findall(r"(\w+):", columns))) for filters, columns in matches
    ]


def test_cohort_retention_prunes_columns_and_pushes_down_time_filter(spark, small_dir):
    plan = get_physical_plan(cohort_retention(spark, small_dir), "formatted")
    [(filters, columns)] = parse_scans(plan, "watch_history")
    assert (
        columns == {"user_id", "movie_id", "watch_date"}
        and "LessThan(watch_date" in filters
    )
    assert [
        columns
        for _, columns in parse_scans(plan, "users") + parse_scans(plan, "movies")
    ] == [{"user_id"}, {"movie_id"}]


def test_activity_features_push_down_time_filter_and_prune_review_text(
    spark, small_dir
):
    plan = get_physical_plan(user_activity_features(spark, small_dir), "formatted")
    for table in ("reviews", "search_logs", "recommendation_logs"):
        [(filters, columns)] = parse_scans(plan, table)
        assert "GreaterThan" in filters and "review_text" not in columns


@pytest.mark.usefixtures("as_on_a_cluster")
def test_watch_totals_are_partially_aggregated_before_user_shuffle(spark, small_dir):
    totals = kpis.aggregate_watch_totals(
        Dataset(spark, small_dir).watches(joined_later="users"), "user_id"
    )
    [exchange_child] = re.findall(
        r"Exchange hashpartitioning\(user_id.*\n(.*)", get_physical_plan(totals)
    )
    assert "partial_count" in exchange_child


def test_duplicate_detection_scans_once_and_does_not_shuffle_text(spark, small_dir):
    counts = profiling.compute_quality_counts(Dataset(spark, small_dir).raw("reviews"))
    assert len(parse_scans(get_physical_plan(counts, "formatted"), "reviews")) == 1
    [shuffle_keys] = re.findall(
        r"Exchange hashpartitioning\((.*)\)", get_physical_plan(counts)
    )
    assert "review_text" not in shuffle_keys and shuffle_keys.count("#") == 3


def test_quality_report_scans_table_twice(spark, sample_dir, tmp_path):
    users = Dataset(spark, sample_dir).raw("users")
    with EventLog(spark, tmp_path) as log:
        ReportStore(spark, f"{tmp_path}/reports").save(
            users, USERS, DEFAULT_AS_OF, "first"
        )
    assert 2 <= log.rows_read() / users.count() < 2.5


def test_totals_upsert_reads_only_incoming_batch(spark, tmp_path):
    totals = TotalsTable(spark, f"{tmp_path}/totals", ["id"])
    totals.upsert(spark.range(50_000).selectExpr("id", "1L AS plays"), 0)
    with EventLog(spark, tmp_path) as log:
        totals.upsert(spark.range(0, 50_000, 5000).selectExpr("id", "1L AS plays"), 1)
    assert log.rows_read() <= 10 and totals.read().filter("plays = 2").count() == 10
