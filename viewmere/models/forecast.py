"""Forecast daily plays per genre and predict a new title's plays from its early performance."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from viewmere.functions.sql import literal, named_exprs
from viewmere.operators.joins import attach_metrics
from viewmere.workspace import materialize

EARLY_DAYS, LAUNCH_DAYS = 14, 90
# Pseudo-count that shrinks weekday factors towards 1. At this many expected plays, the data gets half the weight.
_WEEKDAY_SHRINKAGE = 20


def forecast_genres(
    watch_detail: DataFrame, first_day: date, days: int = 28, half_life_days: int = 56
) -> DataFrame:
    """Return forecast and actual daily plays per genre for ``days`` days starting at ``first_day``.

    The forecast is a level times a weekday factor, both estimated only from data before ``first_day``. The
    factors are pooled across genres to stabilise short series. The level is the exponentially weighted mean of
    the genre's seasonally adjusted plays.
    """
    start = literal(first_day)
    daily_plays = materialize(
        watch_detail.filter("genre IS NOT NULL AND watch_date IS NOT NULL")
        .groupBy("genre", *named_exprs(day="to_date(watch_date)"))
        .agg(*named_exprs(plays="count(*)"))
    )
    date_spine = (
        daily_plays.filter(f"day < {start}")
        .groupBy("genre")
        .agg(*named_exprs(since="min(day)"))
        .selectExpr("genre", f"explode(sequence(since, {start} + {days - 1})) AS day")
    )
    series = materialize(
        date_spine.join(daily_plays, ["genre", "day"], "left")
        .fillna(0)
        .selectExpr("*", "weekday(day) AS weekday")
    )
    history = series.filter(f"day < {start}")

    weekday_factors = (
        history.selectExpr("*", "avg(plays) OVER (PARTITION BY genre) AS expected")
        .groupBy("weekday")
        .agg(
            *named_exprs(
                factor=f"(sum(plays) + {_WEEKDAY_SHRINKAGE}) / (sum(expected) + {_WEEKDAY_SHRINKAGE})"
            )
        )
    )
    weight = (
        f"IF(day < {start}, pow(0.5D, datediff({start}, day) / {half_life_days}), 0D)"
    )
    genre_window = "OVER (PARTITION BY genre)"
    return (
        series.join(weekday_factors, "weekday", "left")
        .fillna(1.0, ["factor"])
        .selectExpr(
            "genre",
            "day AS forecast_day",
            "plays AS actual_watches",
            f"factor * sum({weight} * plays) {genre_window} / sum({weight} * factor) {genre_window} AS forecast_watches",
        )
        .filter(f"forecast_day >= {start}")
    )


def aggregate_launch_plays(movies: DataFrame, watches: DataFrame) -> DataFrame:
    """Count each title's plays in its first two weeks on the platform and in the rest of its first 90 days."""
    titles = movies.select(
        "movie_id", "added_to_platform", "imdb_rating", "is_original", "content_type"
    )
    daily_plays = watches.groupBy(
        "movie_id", *named_exprs(watch_day="to_date(watch_date)")
    ).agg(*named_exprs(plays="count(*)"))

    def sum_plays_between(start_day: int, end_day: int) -> str:
        return f"sum(IF(datediff(watch_day, added_to_platform) BETWEEN {start_day} AND {end_day - 1}, plays, 0))"

    counts = (
        daily_plays.join(titles, "movie_id")
        .groupBy("movie_id")
        .agg(
            *named_exprs(
                early_watches=sum_plays_between(0, EARLY_DAYS),
                second_week_watches=sum_plays_between(EARLY_DAYS // 2, EARLY_DAYS),
                later_watches=sum_plays_between(EARLY_DAYS, LAUNCH_DAYS),
            )
        )
    )
    return attach_metrics(titles, counts, "movie_id")


def _build_launch_features(launches: DataFrame) -> DataFrame:
    feature_exprs = {
        "log_early": "log1p(early_watches)",
        "log_second_week": "log1p(second_week_watches)",
        "is_rated": "imdb_rating IS NOT NULL",
        "critic_rating": "least(greatest(imdb_rating, 0), 10)",
        "original": "is_original",
        "is_series": "content_type ILIKE '%series%'",
    }
    features = launches.selectExpr(
        "*",
        *(
            f"coalesce(CAST({expr} AS DOUBLE), 0D) AS {name}"
            for name, expr in feature_exprs.items()
        ),
    )
    return VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(features)


def predict_launches(past_launches: DataFrame, new_launches: DataFrame) -> DataFrame:
    """Fit a ridge regression of log plays on ``past_launches`` and add ``predicted_watches`` to ``new_launches``.

    With fewer than two past launches, fall back to extrapolating each title's early daily play rate.
    """
    if len(past_launches.take(2)) < 2:
        return new_launches.selectExpr(
            "*",
            f"early_watches * {LAUNCH_DAYS - EARLY_DAYS} / {EARLY_DAYS} AS predicted_watches",
        )
    training = _build_launch_features(past_launches).selectExpr(
        "features", "log1p(later_watches) AS label"
    )
    model = LinearRegression(regParam=0.05, solver="normal").fit(training)
    predictions = model.transform(_build_launch_features(new_launches))
    return predictions.selectExpr(
        *new_launches.columns, "greatest(expm1(prediction), 0D) AS predicted_watches"
    )
