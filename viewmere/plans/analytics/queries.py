"""Analytics queries over the silver tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewmere.config import DEFAULT_AS_OF
from viewmere.operators import (
    audience,
    components,
    conversions,
    searches,
    similarity,
    sketches,
    usage,
)
from viewmere.plans.dataset import Dataset
from viewmere.sources.files import write_table
from viewmere.workspace import generate_unique_path


def churn_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down churn by plan, country, device, age and activity level."""
    dataset = Dataset(spark, data_dir)
    return audience.compute_churn_factors(
        dataset.users, dataset.watches(joined_later="users")
    )


def subscription_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the subscription survival rate by plan and month of tenure."""
    return audience.compute_subscription_survival(Dataset(spark, data_dir).users, as_of)


def genre_preference_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre preferences by age group and gender."""
    return audience.compute_genre_preferences(Dataset(spark, data_dir).watch_detail())


def device_viewing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize viewers, watch duration, completion and downloads by device."""
    return audience.summarize_device_usage(Dataset(spark, data_dir).watch_detail())


def rfm_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score each viewer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    dataset = Dataset(spark, data_dir)
    return audience.assign_rfm_segments(
        dataset.users, dataset.watches(joined_later="users"), as_of
    )


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by shared email addresses."""
    return components.cluster_accounts(Dataset(spark, data_dir).raw("users"))


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute retention by month for each monthly cohort of first-time viewers."""
    return usage.compute_cohort_retention(Dataset(spark, data_dir).watches(), as_of)


def monthly_audience_movement(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count new, retained, returning and lapsed viewers per month."""
    return usage.compute_audience_movement(Dataset(spark, data_dir).watches(), as_of)


def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    first_day: date = date(2024, 1, 1),
) -> DataFrame:
    """Count daily, 7-day and 30-day active viewers for each day from ``first_day`` to the day before ``as_of``."""
    return usage.count_rolling_active_users(
        Dataset(spark, data_dir).watches(), first_day, as_of.date() - timedelta(days=1)
    )


def viewing_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each viewer's consecutive plays to identify binge viewing."""
    return usage.viewing_sittings(Dataset(spark, data_dir).watches())


def weekly_trending_titles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each week's top ten titles by week-over-week viewer gain."""
    dataset = Dataset(spark, data_dir)
    return usage.rank_trending_titles(dataset.watches(), dataset.movies, as_of)


def approx_title_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a compact viewer sketch per title and month, then merge them to estimate monthly, yearly and total reach."""
    monthly_sketches = sketches.build_monthly_reach_sketches(
        Dataset(spark, data_dir).watches()
    )
    return sketches.estimate_reach_by_period(
        write_table(
            monthly_sketches, generate_unique_path(spark, "monthly-reach", out_dir)
        )
    )


def recommendation_algorithm_comparison(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare recommender versions and placements by clicks and by plays within a week."""
    dataset = Dataset(spark, data_dir)
    return conversions.compare_recommenders(
        dataset.silver("recommendation_logs"), dataset.typed("watch_history")
    )


def position_adjusted_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommender versions by clicks, adjusted for position bias."""
    return conversions.compute_position_adjusted_clicks(
        Dataset(spark, data_dir).silver("recommendation_logs")
    )


def search_to_watch_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the search-to-play conversion rate and time to conversion for each query."""
    dataset = Dataset(spark, data_dir)
    return conversions.compute_search_conversion(
        dataset.silver("search_logs"), dataset.watches(joined_later="users")
    )


def search_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular queries for each prefix."""
    return searches.build_autocomplete_suggestions(
        Dataset(spark, data_dir).silver("search_logs")
    )


def search_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top five reformulations (corrections, rewordings and follow-ups) by user count."""
    return searches.find_reformulations(Dataset(spark, data_dir).raw("search_trails"))


def co_watched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten titles with the highest audience overlap for each title."""
    return similarity.find_co_watched_titles(Dataset(spark, data_dir).watches())


def content_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar titles by catalog attributes for each title, including unwatched ones."""
    return similarity.find_similar_by_attributes(Dataset(spark, data_dir).movies)
