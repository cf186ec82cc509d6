"""Predict a user's rating of a title as the global mean plus learned additive effects."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from viewmere.functions.numbers import clamp
from viewmere.functions.sql import literal, named_exprs
from viewmere.operators.joins import attach_attributes, join_dimension
from viewmere.workspace import materialize

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0

# Maps each effect's grouping keys to its shrinkage: the rating count at which the effect is shrunk by half.
_EFFECT_SHRINKAGE = {
    ("critic_band",): 10,
    ("movie_id",): 5,
    ("user_id",): 4,
    ("user_id", "genre"): 5,
}


def observed_ratings(reviews: DataFrame, watches: DataFrame) -> DataFrame:
    """Union ratings from reviews and plays, keeping those that are dated and within the valid range."""
    ratings = reviews.selectExpr(
        "user_id", "movie_id", "rating", "review_date AS rated_at"
    ).union(watches.select("user_id", "movie_id", "user_rating", "watch_date"))
    return ratings.filter(
        f"rated_at IS NOT NULL AND rating BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING}"
    )


def _init_mean_estimate(pairs: DataFrame, movies: DataFrame, mean: float) -> DataFrame:
    movie_features = movies.selectExpr(
        "movie_id", "genre", "round(imdb_rating) AS critic_band"
    )
    return attach_attributes(
        pairs, movie_features, "movie_id", movie_features.columns
    ).selectExpr("*", f"{literal(mean)} AS estimate")


def _add_effect(pairs: DataFrame, effect: DataFrame) -> DataFrame:
    joined = join_dimension(pairs, effect, effect.drop("effect").columns, "left")
    return joined.selectExpr(
        "* EXCEPT (estimate, effect)", "estimate + coalesce(effect, 0D) AS estimate"
    )


@dataclass(frozen=True)
class RatingModel:
    """Baseline rating model with effects for IMDb rating band, title, user and user-genre pair.

    Each effect is the mean residual after the preceding effects, shrunk towards 0 for groups with few ratings (the
    baseline predictors of Koren, "Factor in the Neighbors", 2010). Unseen users and titles get an effect of 0.
    """

    movies: DataFrame
    mean: float
    effects: tuple[DataFrame, ...]

    @classmethod
    def fit(cls, ratings: DataFrame, movies: DataFrame) -> "RatingModel":
        """Fit on one ``rating`` per ``user_id`` and ``movie_id``. ``ratings`` is scanned once per effect."""
        mean = (
            ratings.selectExpr("avg(rating)").first()[0]
            or (LOWEST_RATING + HIGHEST_RATING) / 2
        )
        movies = materialize(movies.select("movie_id", "genre", "imdb_rating"))
        estimates = _init_mean_estimate(ratings, movies, mean)
        effects = []
        for keys, shrinkage in _EFFECT_SHRINKAGE.items():
            effect_exprs = named_exprs(
                effect=f"sum(rating - estimate) / (count(*) + {shrinkage})"
            )
            effects.append(materialize(estimates.groupBy(*keys).agg(*effect_exprs)))
            estimates = _add_effect(estimates, effects[-1])
        return cls(movies, mean, tuple(effects))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, clamped to the valid range, for each ``user_id`` and ``movie_id`` pair."""
        estimates = _init_mean_estimate(pairs, self.movies, self.mean)
        for effect in self.effects:
            estimates = _add_effect(estimates, effect)
        return estimates.select(
            *pairs.columns,
            clamp("estimate", LOWEST_RATING, HIGHEST_RATING).alias("predicted_rating"),
        )
