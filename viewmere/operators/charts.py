"""Datasets for the dashboard charts. Rankings break ties by label so that results are deterministic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from viewmere.config import HIGH_SCORE
from viewmere.functions.numbers import round_score
from viewmere.functions.sql import literal, named_exprs
from viewmere.operators.distributions import (
    compute_box_stats,
    histogram,
    rank_value_frequencies,
    compute_value_frequencies,
)
from viewmere.operators.ordering import add_row_number, top_k
from viewmere.operators.reshape import aggregate_rows, union_with_labels, union_all
from viewmere.workspace import materialize

DEFAULT_BINS = 30
TOP_K = 10


def _rename_to_user_count(chart: DataFrame) -> DataFrame:
    return chart.withColumnRenamed("row_count", "user_count")


def age_histogram(users: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Count users per age bin."""
    return _rename_to_user_count(histogram(users, "age", bins))


def subscription_mix(users: DataFrame) -> DataFrame:
    """Rank subscription types by user count, largest first."""
    return _rename_to_user_count(rank_value_frequencies(users, "subscription_type"))


def top_countries(users: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` countries by user count."""
    return _rename_to_user_count(rank_value_frequencies(users, "country", k))


def join_timeline(users: DataFrame) -> DataFrame:
    """Count sign-ups per day in date order, omitting days with no sign-ups."""
    return _rename_to_user_count(
        add_row_number(
            compute_value_frequencies(users, "CAST(to_date(join_date) AS STRING)"),
            ["label"],
        )
    )


def user_demographics(users: DataFrame) -> DataFrame:
    """Union the subscription mix, top countries and sign-up timeline for the user panel, labelled by ``chart``."""
    builders = (subscription_mix, top_countries, join_timeline)
    return union_with_labels(
        {builder.__name__: builder(users) for builder in builders}, "chart"
    )


def action_mix(watches: DataFrame) -> DataFrame:
    """Compute the count and percentage of plays by the action that ended them."""
    return compute_value_frequencies(watches, "action").selectExpr(
        "label AS action", "row_count AS watches", "percentage"
    )


def aggregate_viewing_totals(watch_detail: DataFrame) -> DataFrame:
    """Pre-aggregate plays by subscription type, genre and hour, so all viewing charts share one scan of the log."""
    return watch_detail.groupBy(
        "subscription_type", "genre", *named_exprs(hour="hour(watch_date)")
    ).agg(
        *named_exprs(
            plays="count(*)",
            timed="count(watch_duration)",
            minutes="sum(watch_duration)",
            flagged="count(completed)",
            completed="sum(completed)",
        )
    )


def _build_viewing_chart(
    totals: DataFrame, label_sql: str, metric_sql: str
) -> DataFrame:
    labelled = totals.withColumn("label", F.expr(label_sql)).filter("label IS NOT NULL")
    return labelled.groupBy("label").agg(
        *named_exprs(watches="sum(plays)", metric_value=f"CAST({metric_sql} AS DOUBLE)")
    )


def duration_by_subscription(totals: DataFrame) -> DataFrame:
    """Compute mean minutes per play by subscription type, from :func:`aggregate_viewing_totals`."""
    chart = _build_viewing_chart(
        totals, "subscription_type", "try_divide(sum(minutes), sum(timed))"
    )
    return add_row_number(chart, ["label"])


def top_genres(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` genres by play count, from :func:`aggregate_viewing_totals`."""
    return top_k(
        _build_viewing_chart(totals, "genre", "sum(plays)"),
        k,
        [desc("metric_value"), "label"],
    )


def top_genre_completion(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` genres by completion rate, from :func:`aggregate_viewing_totals`."""
    chart = _build_viewing_chart(
        totals, "genre", "try_divide(sum(completed), sum(flagged))"
    )
    return top_k(chart, k, [desc("metric_value"), "label"])


def watches_by_hour(totals: DataFrame) -> DataFrame:
    """Count plays by hour of day, from :func:`aggregate_viewing_totals`."""
    chart = _build_viewing_chart(
        totals, "lpad(CAST(hour AS STRING), 2, '0')", "sum(plays)"
    )
    return chart.selectExpr("*", "row_number() OVER (ORDER BY label) AS place")


def watch_patterns(watch_detail: DataFrame) -> DataFrame:
    """Union the four viewing panel charts built from ``watch_detail``, labelled by ``chart``."""
    totals = materialize(aggregate_viewing_totals(watch_detail))
    builders = (
        duration_by_subscription,
        top_genres,
        top_genre_completion,
        watches_by_hour,
    )
    return union_with_labels(
        {builder.__name__: builder(totals) for builder in builders}, "chart"
    )


def score_histogram(
    kpis: DataFrame, score_column: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count users per score bin."""
    return _rename_to_user_count(
        histogram(
            kpis.select(round_score(score_column).alias(score_column)),
            score_column,
            bins,
        )
    )


def score_histograms(engagement: DataFrame, retention: DataFrame) -> DataFrame:
    """Union the engagement and retention score histograms, labelled by ``score_name``."""
    tables = {"engagement": engagement, "retention": retention}
    return union_with_labels(
        {name: score_histogram(df, f"{name}_score") for name, df in tables.items()},
        "score_name",
    )


def engagement_box_stats(engagement: DataFrame) -> DataFrame:
    """Compute box plot statistics of the engagement score by subscription type."""
    scores = engagement.select(
        "subscription_type", round_score("engagement_score").alias("score")
    )
    return _rename_to_user_count(
        compute_box_stats(scores, "score", "subscription_type")
    ).withColumnRenamed("median", "median_score")


def top_content(content: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` titles by engagement score."""
    scored = content.withColumn("compared", round_score("engagement_score"))
    return top_k(scored, k, [desc("compared"), "movie_id"]).selectExpr(
        "movie_id",
        "place",
        "title",
        "engagement_score",
        "avg_rating",
        "completion_rate",
        "total_watches",
    )


def rating_vs_completion(content: DataFrame) -> DataFrame:
    """Return scatter plot data of average rating against completion rate, with one point per title."""
    return content.selectExpr(
        "movie_id", "avg_rating", "completion_rate", "total_watches"
    )


def retention_by_subscription(retention: DataFrame) -> DataFrame:
    """Rank subscription types by mean retention score."""
    subscription_stats = retention.groupBy("subscription_type").agg(
        *named_exprs(user_count="count(*)", avg_retention_score="avg(retention_score)")
    )
    scored = subscription_stats.withColumn(
        "compared", round_score("avg_retention_score")
    )
    return add_row_number(scored, [desc("compared"), "subscription_type"]).drop(
        "compared"
    )


def headline_metrics(
    engagement: DataFrame, content: DataFrame, retention: DataFrame
) -> DataFrame:
    """Compute the dashboard's six headline KPIs as rows of ``metric`` and ``metric_value``."""

    def compute_means(kpis: DataFrame, **metrics: str) -> DataFrame:
        rows = [
            {"metric": literal(name), "metric_value": f"avg({expr})"}
            for name, expr in metrics.items()
        ]
        return aggregate_rows(kpis, rows)

    return union_all(
        [
            compute_means(
                engagement.withColumn("compared", round_score("engagement_score")),
                avg_engagement_score="engagement_score",
                highly_engaged_pct=f"IF(compared > {literal(HIGH_SCORE)}, 100, 0)",
            ),
            compute_means(
                content,
                avg_content_rating="avg_rating",
                avg_completion_pct="100 * completion_rate",
            ),
            compute_means(
                retention,
                avg_retention_score="retention_score",
                active_users_pct="IF(is_active, 100, 0)",
            ),
        ]
    )
