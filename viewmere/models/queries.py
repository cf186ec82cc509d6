"""Modelling jobs. Predictive jobs train on historical data and return actual values alongside predictions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from viewmere.config import DEFAULT_AS_OF
from viewmere.functions.sql import literal, named_exprs
from viewmere.models import (
    churn,
    early_warning,
    forecast,
    ratings,
    recommender,
    related_searches,
    segments,
    text,
)
from viewmere.operators.searches import MIN_SEARCHERS, with_query_text
from viewmere.plans.dataset import Dataset
from viewmere.workspace import materialize

# Models train on data before this date, holding out the last quarter for evaluation.
HOLDOUT_START = date(2025, 10, 1)


def churn_prediction(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Predict each user's churn probability with a model that was not trained on that user's label."""
    data = Dataset(spark, data_dir)
    return churn.predict_churn(data.users, data.watches(joined_later="users"), as_of)


def churn_early_warning(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = HOLDOUT_START,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each subscriber's probability of cancelling within ``horizon_days`` of ``cut_off`` from earlier data."""
    data = Dataset(spark, data_dir)
    payment_failures = data.raw("subscription_events").filter(
        "event_type = 'payment_failed'"
    )
    records = early_warning.Records(
        data.users, data.subscription_periods(), data.watches("users"), payment_failures
    )
    return early_warning.predict_cancellations(records, cut_off, horizon_days)


def rating_prediction(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Return predicted and actual ratings for user-title pairs first rated in the holdout period."""
    data = Dataset(spark, data_dir)
    train_filter = f"rated_at < {literal(hold_out_from)}"
    pairs = materialize(
        ratings.observed_ratings(data.silver("reviews"), data.watches())
        .groupBy("user_id", "movie_id")
        .agg(
            *named_exprs(
                rating=f"avg(IF({train_filter}, rating, NULL))",
                actual_rating="avg(rating)",
            )
        )
    )
    model = ratings.RatingModel.fit(pairs.filter("rating IS NOT NULL"), data.movies)
    return model.predict(pairs.filter("rating IS NULL").drop("rating"))


def personal_recommendations(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Recommend ten unwatched titles per viewer based on watch history."""
    data = Dataset(spark, data_dir)
    return recommender.recommend_titles(
        data.watches().filter(f"watch_date < {literal(hold_out_from)}"), data.movies
    )


def genre_viewing_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 12, 4)
) -> DataFrame:
    """Forecast four weeks of daily plays for each genre."""
    return forecast.forecast_genres(Dataset(spark, data_dir).watch_detail(), first_day)


def title_popularity_prediction(
    spark: SparkSession,
    data_dir: str,
    learn_from: tuple[date, date] = (date(2024, 1, 1), date(2024, 9, 30)),
    predict_for: tuple[date, date] = (date(2025, 1, 1), date(2025, 9, 30)),
) -> DataFrame:
    """Use each new title's first two weeks to predict its plays in the rest of its first 90 days."""
    data = Dataset(spark, data_dir)
    launches = materialize(forecast.aggregate_launch_plays(data.movies, data.watches()))
    past_launches, new_launches = (
        launches.filter(
            f"added_to_platform BETWEEN {literal(start_date)} AND {literal(end_date)}"
        )
        for start_date, end_date in (learn_from, predict_for)
    )
    predictions = forecast.predict_launches(past_launches, new_launches)
    return predictions.select(
        "movie_id", "early_watches", "later_watches", "predicted_watches"
    )


def review_sentiment(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Predict a sentiment class and a score from -1 to 1 for each review with non-blank text."""
    reviews = Dataset(spark, data_dir).raw("reviews").filter("trim(review_text) != ''")
    scored = text.score_sentiment(reviews, f"review_date < {literal(hold_out_from)}")
    return scored.select(
        "review_id",
        "review_date",
        "sentiment",
        "predicted_sentiment",
        "sentiment_score",
    )


def search_intent(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Classify each search's intent as title, genre, person or help, training on hand-labelled searches."""
    searches = with_query_text(Dataset(spark, data_dir).raw("search_logs"))
    classified = text.classify_intent(
        searches, f"search_date < {literal(hold_out_from)}"
    )
    return classified.select(
        "search_id", "search_date", "query_text", "intent", "predicted_intent"
    )


def _load_viewing_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return segments.viewing_habits(data.watches(joined_later="users")).join(
        data.users, "user_id", "left_semi"
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster viewers into five segments by play count, completion rate and viewing times."""
    return segments.kmeans_segments(_load_viewing_habits(spark, data_dir))


def user_density_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment viewers by density-based clustering of their habits and flag outliers."""
    return segments.segment_by_habit_density(_load_viewing_habits(spark, data_dir))


def related_search_suggestions(
    spark: SparkSession, data_dir: str, min_searchers: int = MIN_SEARCHERS
) -> DataFrame:
    """Suggest up to five related queries per query, using word embeddings learned from search histories."""
    return related_searches.related_searches(
        Dataset(spark, data_dir).raw("search_logs"), min_searchers=min_searchers
    )
