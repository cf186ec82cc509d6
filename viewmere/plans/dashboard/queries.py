"""Dashboard jobs: the full refresh and individual panel queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewmere.config import DEFAULT_AS_OF
from viewmere.operators import charts
from viewmere.plans.dashboard.refresh import refresh_dashboard
from viewmere.plans.dataset import Dataset
from viewmere.plans.lake.gold import CONTENT, ENGAGEMENT, RETENTION
from viewmere.plans.lake.run import LakeRun, RunOptions
from viewmere.workspace import run_concurrently


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the lake, refresh every chart's table from it, and return the six headline metrics."""
    run = LakeRun.start(
        spark, out_dir, as_of, options=RunOptions(report_stages=("raw",))
    )
    run.build(Dataset(spark, data_dir).raw_tables())
    return refresh_dashboard(run.lake)["headline_metrics"]


def dashboard_user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan distribution, top ten countries and sign-up timeline of the bronze users."""
    return charts.user_demographics(Dataset(spark, data_dir).bronze("users"))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of bronze user ages within the plausible range, using 30 equal-width bins."""
    return charts.age_histogram(Dataset(spark, data_dir).bronze("users"))


def dashboard_watch_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean watch duration by plan, the top genres by plays and by completion, and plays by hour of day."""
    return charts.watch_patterns(Dataset(spark, data_dir).watch_detail())


def watch_action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down raw plays by final action: started, paused, stopped or completed."""
    return charts.action_mix(Dataset(spark, data_dir).raw("watch_history"))


def kpi_score_histograms(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build histograms of user engagement and retention scores, using 30 equal-width bins each."""
    tables = run_concurrently(
        spark, [ENGAGEMENT, RETENTION], Dataset(spark, data_dir, as_of).gold
    )
    return charts.score_histograms(tables[ENGAGEMENT], tables[RETENTION])


def engagement_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the engagement score for each plan."""
    return charts.engagement_box_stats(Dataset(spark, data_dir).gold(ENGAGEMENT))


def top_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-performing titles."""
    return charts.top_content(Dataset(spark, data_dir).gold(CONTENT))


def rating_vs_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's mean rating, completion rate and play count."""
    return charts.rating_vs_completion(Dataset(spark, data_dir).gold(CONTENT))


def retention_by_subscription(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank subscription plans by mean user retention score."""
    return charts.retention_by_subscription(
        Dataset(spark, data_dir, as_of).gold(RETENTION)
    )
