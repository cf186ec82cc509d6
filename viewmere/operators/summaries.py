"""Summaries and audits of the gold tables. Means are unweighted and include the zero-filled rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if

from viewmere.config import HIGH_CLICK_THROUGH_RATE, HIGH_SCORE
from viewmere.functions.numbers import round_score
from viewmere.functions.sql import literal, named_exprs
from viewmere.operators.joins import attach_metrics, attach_summary
from viewmere.operators.kpis import score_retention, compute_viewing_spans
from viewmere.operators.reshape import create_literal_df
from viewmere.workspace import materialize


def _count_above(score_column: str, threshold: float, alias: str) -> Column:
    return count_if(round_score(score_column) > threshold).alias(alias)


def _fill_absent_with_zero(kpis: DataFrame, *optional_columns: str) -> DataFrame:
    return kpis.selectExpr(
        "*", *(f"0D AS {name}" for name in optional_columns if name not in kpis.columns)
    )


def engagement_summary(engagement: DataFrame) -> DataFrame:
    """Return a single-row summary of user counts, engagement scores and watches per user."""
    return engagement.agg(
        *named_exprs(
            total_users="count(*)", avg_engagement_score="avg(engagement_score)"
        ),
        _count_above("engagement_score", HIGH_SCORE, "highly_engaged_users"),
        *named_exprs(avg_watches_per_user="avg(total_watches)"),
    )


def content_summary(content: DataFrame) -> DataFrame:
    """Return a single-row summary of total and top-performing titles, watch duration and completion rate."""
    return _fill_absent_with_zero(content, "avg_duration", "completion_rate").agg(
        *named_exprs(total_movies="count(*)", avg_watch_duration="avg(avg_duration)"),
        _count_above("engagement_score", HIGH_SCORE, "top_performing_count"),
        *named_exprs(avg_completion_rate="avg(completion_rate)"),
    )


def recommendation_summary(recommendations: DataFrame) -> DataFrame:
    """Return a single-row summary of recommendation impressions and click-through rates."""
    return _fill_absent_with_zero(recommendations, "click_through_rate").agg(
        *named_exprs(
            total_recommendations="coalesce(sum(times_recommended), 0)",
            avg_click_through_rate="avg(click_through_rate)",
        ),
        _count_above(
            "click_through_rate", HIGH_CLICK_THROUGH_RATE, "high_ctr_content_count"
        ),
    )


def retention_summary(retention: DataFrame) -> DataFrame:
    """Return a single-row summary of active users and retention metrics."""
    return retention.agg(
        *named_exprs(
            active_users="count_if(is_active)",
            avg_retention_score="avg(retention_score)",
            avg_days_between_watches="avg(days_between_watches)",
        ),
        _count_above("retention_score", HIGH_SCORE, "high_retention_users"),
    )


def audit_retention_scores(scored: DataFrame) -> DataFrame:
    """Return a single-row audit of score clipping and null dates in the output of ``score_retention``."""
    return scored.withColumn("compared", round_score("raw_score")).agg(
        *named_exprs(
            total_users="count(*)",
            active_users="count_if(is_active)",
            avg_raw_score="avg(raw_score)",
            max_raw_score="max(raw_score)",
            avg_clipped_score="avg(retention_score)",
            scores_below_zero="count_if(compared < 0)",
            scores_above_one="count_if(compared > 1)",
            null_first_watch="count_if(first_watch IS NULL)",
            null_last_watch="count_if(last_watch IS NULL)",
            null_join_date="count_if(join_date IS NULL)",
        )
    )


def compute_retention_history(
    users: DataFrame, watches: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute a point-in-time retention summary as of the start of each date, using only plays loaded by then.

    The log is scanned once regardless of the number of dates. Plays are aggregated by user and the first snapshot
    date that includes them, and each user's cumulative viewing span is forward-filled until it next changes.
    """
    dates = sorted(set(dates))
    when_clauses = " ".join(
        f"WHEN greatest(to_date(watch_date), load_date) < {literal(day)} THEN {position}"
        for position, day in enumerate(dates, start=1)
    )
    bucketed_watches = watches.selectExpr(
        "user_id", "watch_date", f"CASE {when_clauses} END AS position"
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY position)"
    changes = materialize(
        compute_viewing_spans(
            bucketed_watches.filter("position IS NOT NULL"), ["user_id", "position"]
        )
        .join(users, "user_id", "left_semi")
        .selectExpr(
            f"min(first_watch) {user_window} AS first_watch",
            f"max(last_watch) {user_window} AS last_watch",
            f"sum(total_watches) {user_window} AS total_watches",
            "position",
            f"lead(position, 1, {len(dates) + 1}) {user_window} - position AS holds_for",
        )
    )
    spans = changes.selectExpr(
        "*", f"explode(slice({literal(dates)}, position, holds_for)) AS as_of_date"
    )
    totals = (
        score_retention(spans, "as_of_date", by=["as_of_date"])
        .groupBy("as_of_date")
        .agg(
            *named_exprs(
                users_with_watches="count(*)",
                active_users="count_if(is_active)",
                score_sum="sum(retention_score)",
                span_sum="sum(days_between_watches)",
            ),
            _count_above("retention_score", HIGH_SCORE, "high_retention_users"),
        )
    )
    date_spine = create_literal_df(
        users.sparkSession, [(day,) for day in dates], "as_of_date date"
    )
    history = attach_summary(
        attach_metrics(date_spine, totals, "as_of_date"),
        users.selectExpr("count(*) AS users"),
    )
    return history.selectExpr(
        "as_of_date",
        "users_with_watches",
        "active_users",
        "try_divide(score_sum, users) AS avg_retention_score",
        "try_divide(span_sum, users) AS avg_days_between_watches",
        "high_retention_users",
    )
