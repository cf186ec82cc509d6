"""The four gold KPI tables.

Each table has one row per user or title, with zeros for those without activity. Logs are first aggregated into
*totals*, which are additive across batches, and then joined to their dimension and scored. If a log lacks an
optional column, the KPIs and the score term that depend on it are omitted; the other weights are not rescaled.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viewmere import config
from viewmere.config import ContentWeights, EngagementWeights, RetentionWeights
from viewmere.functions.numbers import clamp, safe_divide, share_of_max
from viewmere.functions.sql import literal, named_exprs
from viewmere.functions.times import whole_days_between
from viewmere.operators.cleaning import drop_undated
from viewmere.operators.joins import attach_maxima, attach_metrics, normalize_by_max
from viewmere.workspace import materialize

_VIEWING_KPIS = ("total_watches", "total_duration", "avg_duration", "completed_watches")
RETENTION_COLUMNS = (
    "user_id",
    "first_watch",
    "last_watch",
    "days_to_first_watch",
    "days_between_watches",
    "watch_frequency",
    "is_active",
    "subscription_type",
    "join_date",
    "total_watches",
    "retention_score",
)

# Maps each mean to its (numerator, denominator) columns.
_MEAN_COMPONENTS = {
    "avg_duration": ("total_duration", "timed_watches"),
    "completion_rate": ("completed_watches", "flagged_watches"),
    "completed_share": ("completed_watches", "total_watches"),
    "avg_rating": ("total_rating", "total_reviews"),
    "click_through_rate": ("times_clicked", "times_answered"),
}


def _select_existing_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(*(name for name in columns if name in df.columns))


def _with_means(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            name: safe_divide(*operands)
            for name, operands in _MEAN_COMPONENTS.items()
            if operands[0] in totals.columns
        }
    )


def _with_normalized_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Normalize by table-wide maxima. ``df`` is materialized first so the source logs are scanned only once."""
    return normalize_by_max(
        materialize(df), [name for name in columns if name in df.columns]
    )


def _with_score(df: DataFrame, name: str, weights: Mapping[str, float]) -> DataFrame:
    terms = [
        f"{literal(weight)} * {column}"
        for column, weight in weights.items()
        if column in df.columns
    ]
    return df.withColumn(name, expr(" + ".join(terms)))


def aggregate_watch_totals(
    watches: DataFrame, key: str, **extra_aggs: str
) -> DataFrame:
    """Aggregate watch events into counts and sums per ``key``, plus any ``extra_aggs``."""
    aggs = {"total_watches": "count(*)"}
    if "watch_duration" in watches.columns:
        aggs |= {
            "timed_watches": "count(watch_duration)",
            "total_duration": "sum(watch_duration)",
        }
    if "completed" in watches.columns:
        aggs |= {
            "flagged_watches": "count(completed)",
            "completed_watches": "sum(CAST(completed AS INT))",
        }
    return watches.groupBy(key).agg(*named_exprs(**aggs, **extra_aggs))


def aggregate_review_totals(reviews: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute the count and sum of ratings per title, plus any ``extra_aggs``."""
    aggs = named_exprs(
        total_reviews="count(rating)", total_rating="sum(rating)", **extra_aggs
    )
    return reviews.groupBy("movie_id").agg(*aggs)


def compute_review_metrics(reviews: DataFrame) -> DataFrame:
    """Compute the rating count and mean rating per reviewed title. The mean is 0 if all ratings are null."""
    return _with_means(aggregate_review_totals(reviews)).drop("total_rating")


def score_engagement(
    users: DataFrame,
    totals: DataFrame,
    weights: EngagementWeights = config.ENGAGEMENT_WEIGHTS,
) -> DataFrame:
    """Compute engagement KPIs for every user from :func:`aggregate_watch_totals` grouped by ``user_id``."""
    attributes = ("country", "age", "subscription_type")
    metrics = _with_means(
        attach_metrics(
            _select_existing_columns(users, "user_id", *attributes), totals, "user_id"
        )
    )
    column_weights = {
        "norm_total_watches": weights.watches,
        "completed_share": weights.completion,
        "norm_avg_duration": weights.duration,
    }
    scored = _with_score(
        _with_normalized_columns(metrics, "total_watches", "avg_duration"),
        "engagement_score",
        column_weights,
    )
    return _select_existing_columns(
        scored, "user_id", *_VIEWING_KPIS, *attributes, "engagement_score"
    )


def user_engagement(
    users: DataFrame,
    watches: DataFrame,
    weights: EngagementWeights = config.ENGAGEMENT_WEIGHTS,
) -> DataFrame:
    """Score each user by watch count, share of watches completed and mean watch duration."""
    return score_engagement(users, aggregate_watch_totals(watches, "user_id"), weights)


def score_content(
    movies: DataFrame,
    totals: DataFrame,
    weights: ContentWeights = config.CONTENT_WEIGHTS,
) -> DataFrame:
    """Compute performance KPIs per title from :func:`aggregate_watch_totals` and :func:`aggregate_review_totals`."""
    attributes = ("title", "genre", "release_year")
    metrics = _with_means(
        attach_metrics(
            _select_existing_columns(movies, "movie_id", *attributes),
            totals,
            "movie_id",
        )
    )
    column_weights = {
        "norm_total_watches": weights.watches,
        "completion_rate": weights.completion,
        "norm_avg_rating": weights.rating,
    }
    scored = _with_score(
        _with_normalized_columns(metrics, "total_watches", "avg_rating"),
        "engagement_score",
        column_weights,
    )
    kpi_columns = (*_VIEWING_KPIS, "completion_rate", "total_reviews", "avg_rating")
    return _select_existing_columns(
        scored, "movie_id", *kpi_columns, *attributes, "engagement_score"
    )


def content_performance(
    movies: DataFrame,
    watches: DataFrame,
    reviews: DataFrame | None = None,
    weights: ContentWeights = config.CONTENT_WEIGHTS,
) -> DataFrame:
    """Score each title by watch count, completion rate and, if there are reviews, mean rating."""
    totals = aggregate_watch_totals(watches, "movie_id")
    if reviews is not None and "rating" in reviews.columns:
        totals = totals.join(aggregate_review_totals(reviews), "movie_id", "full")
    return score_content(movies, totals, weights)


def recommendation_kpis(movies: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Compute impressions, clicks, click-through rate (CTR) and impression-weighted CTR per title.

    A row with a null ``clicked`` value counts as an impression but is excluded from the CTR.
    """
    aggs = {"times_recommended": "count(*)"}
    relevance_expr = "0D"
    if "clicked" in recommendations.columns:
        aggs |= {
            "times_answered": "count(clicked)",
            "times_clicked": "sum(CAST(clicked AS INT))",
        }
        relevance_expr = "click_through_rate * norm_times_recommended"
    totals = recommendations.groupBy("movie_id").agg(*named_exprs(**aggs))
    metrics = _with_means(
        attach_metrics(
            _select_existing_columns(movies, "movie_id", "title", "genre"),
            totals,
            "movie_id",
        )
    )
    scored = _with_normalized_columns(metrics, "times_recommended").withColumn(
        "recommendation_relevance", expr(relevance_expr)
    )
    kpi_columns = (
        "times_recommended",
        "times_clicked",
        "click_through_rate",
        "recommendation_relevance",
    )
    return _select_existing_columns(scored, "movie_id", *kpi_columns, "title", "genre")


def compute_viewing_spans(
    watches: DataFrame, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Compute each viewer's first and last watch date and watch count, ignoring undated events."""
    aggs = named_exprs(
        first_watch="min(watch_date)",
        last_watch="max(watch_date)",
        total_watches="count(*)",
    )
    return drop_undated(watches).groupBy(*by).agg(*aggs)


def build_user_spans(users: DataFrame, watches: DataFrame) -> DataFrame:
    """Join each user's subscription type and join date to :func:`compute_viewing_spans`, materialized for reuse."""
    subscription_expr = (
        "subscription_type" if "subscription_type" in users.columns else "NULL"
    )
    join_date_expr = "join_date" if "join_date" in users.columns else "NULL"
    accounts = users.selectExpr(
        "user_id",
        f"coalesce({subscription_expr}, 'unknown') AS subscription_type",
        f"CAST({join_date_expr} AS TIMESTAMP_NTZ) AS join_date",
    )
    spans = attach_metrics(accounts, compute_viewing_spans(watches), "user_id")
    spans = spans.withColumn(
        "days_to_first_watch", whole_days_between("join_date", "first_watch")
    )
    return materialize(spans.fillna(0, ["days_to_first_watch"]))


def score_retention(
    spans: DataFrame,
    as_of_expr: str,
    by: Sequence[str] = (),
    weights: RetentionWeights = config.RETENTION_WEIGHTS,
) -> DataFrame:
    """Add the retention KPIs to viewing spans, as of the time given by the SQL expression ``as_of_expr``.

    ``raw_score`` is the score before it is clamped to [0, 1]; watches after that time can push it above 1.
    Maxima are computed per ``by`` group. ``spans`` is read twice and should be materialized.
    """
    with_day_counts = spans.withColumns(
        {
            "days_between_watches": whole_days_between("first_watch", "last_watch"),
            "idle_days": whole_days_between("last_watch", as_of_expr),
        }
    ).fillna(0, ["days_between_watches"])
    with_frequency = with_day_counts.withColumn(
        "watch_frequency", safe_divide("total_watches * 30", "days_between_watches")
    )
    score_components = attach_maxima(
        with_frequency, ["idle_days", "watch_frequency", "days_between_watches"], by
    ).withColumns(
        {
            "is_active": expr(
                f"coalesce(idle_days <= {config.ACTIVE_WITHIN_DAYS}, false)"
            ),
            "recency": expr(
                "IF(max_idle_days > 0, coalesce(1 - idle_days / max_idle_days, 0D), 0D)"
            ),
            "frequency": share_of_max("watch_frequency", "max_watch_frequency"),
            "longevity": share_of_max(
                "days_between_watches", "max_days_between_watches"
            ),
        }
    )
    column_weights = {
        "recency": weights.recency,
        "frequency": weights.frequency,
        "longevity": weights.longevity,
    }
    return _with_score(score_components, "raw_score", column_weights).withColumn(
        "retention_score", clamp("raw_score", 0.0, 1.0)
    )


def retention_kpis(
    users: DataFrame,
    watches: DataFrame,
    as_of: datetime,
    weights: RetentionWeights = config.RETENTION_WEIGHTS,
) -> DataFrame:
    """Score each user by viewing recency, frequency and longevity."""
    scored = score_retention(
        build_user_spans(users, watches), literal(as_of), weights=weights
    )
    return scored.selectExpr(*RETENTION_COLUMNS)
