"""Time-based viewing metrics: cohorts, active users, sessionization and trends.

Plays of high-volume accounts and popular titles are pre-aggregated to one row per period before any window
function runs, so the number of periods bounds the size of their window partitions.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from viewmere.functions.numbers import safe_divide
from viewmere.functions.sql import literal, named_exprs, record
from viewmere.functions.times import month_start, time_bucket
from viewmere.operators.cleaning import drop_undated
from viewmere.operators.joins import attach_attributes, attach_metrics, join_dimension
from viewmere.operators.ordering import top_k
from viewmere.workspace import stage

ACTIVITY_WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}
MAX_PLAY_MINUTES = 1440


def _get_viewer_months(watches: DataFrame, as_of: datetime) -> DataFrame:
    past_watches = watches.filter(f"watch_date < {literal(as_of)}")
    return past_watches.select(
        "user_id", month_start("watch_date").alias("month")
    ).distinct()


def compute_cohort_retention(watches: DataFrame, as_of: datetime) -> DataFrame:
    """Compute monthly retention for cohorts defined by each viewer's first active month."""
    return (
        _get_viewer_months(watches, as_of)
        .selectExpr("month", "min(month) OVER (PARTITION BY user_id) AS cohort_month")
        .groupBy(
            "cohort_month",
            *named_exprs(
                month_offset="CAST(months_between(month, cohort_month) AS INT)"
            ),
        )
        .agg(*named_exprs(active_users="count(*)"))
        .selectExpr(
            "*", "max(active_users) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr(
            "* EXCEPT (active_users)",
            "active_users",
            "active_users / cohort_size AS retention_rate",
        )
    )


def compute_audience_movement(watches: DataFrame, as_of: datetime) -> DataFrame:
    """Count new, retained, returning (reactivated) and lapsed viewers per month.

    The month-over-month change in ``viewers`` is ``new + returning - lapsed``.
    """
    user_window = "OVER (PARTITION BY user_id ORDER BY month)"
    status_expr = "CASE WHEN earlier IS NULL THEN 'new' WHEN earlier = add_months(month, -1) THEN 'retained' END"
    transitions = (
        record(month_start="month", move=f"coalesce({status_expr}, 'returning')"),
        record(
            month_start="add_months(month, 1)",
            move="IF(later = add_months(month, 1), NULL, 'lapsed')",
        ),
    )
    counts = {
        f"{status}_viewers": f"count_if(move = '{status}')"
        for status in ("new", "retained", "returning", "lapsed")
    }
    return (
        _get_viewer_months(watches, as_of)
        .selectExpr(
            "month",
            f"lag(month) {user_window} AS earlier",
            f"lead(month) {user_window} AS later",
        )
        .selectExpr(f"inline(array({', '.join(transitions)}))")
        .filter(f"month_start < {literal(as_of)}")
        .groupBy("month_start")
        .agg(*named_exprs(viewers="count_if(move != 'lapsed')", **counts))
    )


def count_rolling_active_users(
    watches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute exact distinct viewer counts over trailing 1-, 7- and 30-day windows for each day in a date range.

    Each viewing day starts an active interval that ends when the window expires or on the user's next viewing day.
    A running sum of +1/-1 deltas at the interval boundaries needs six rows per viewing day, regardless of window length.
    """
    start_sql = literal(first_day)
    end_sql = literal(last_day)
    viewer_days = (
        watches.selectExpr("user_id", "to_date(watch_date) AS day")
        .filter(
            f"day > date_sub({start_sql}, {max(ACTIVITY_WINDOWS.values())}) AND day <= {end_sql}"
        )
        .distinct()
        .selectExpr(
            "day", "lead(day) OVER (PARTITION BY user_id ORDER BY day) AS next_day"
        )
    )
    delta_structs = [
        record(
            length=str(length),
            activity_day=f"greatest({boundary}, {start_sql})",
            step=delta,
        )
        for length in ACTIVITY_WINDOWS.values()
        for boundary, delta in [
            ("day", "1"),
            (f"least(date_add(day, {length}), next_day)", "-1"),
        ]
    ]
    daily_deltas = (
        viewer_days.selectExpr(f"inline(array({', '.join(delta_structs)}))")
        .groupBy("activity_day")
        .agg(
            *named_exprs(
                **{
                    name: f"sum(IF(length = {length}, step, 0))"
                    for name, length in ACTIVITY_WINDOWS.items()
                }
            )
        )
    )
    date_spine = watches.sparkSession.sql(
        f"SELECT explode(sequence({start_sql}, {end_sql})) AS activity_day"
    )
    active_users = attach_metrics(date_spine, daily_deltas, "activity_day").selectExpr(
        "activity_day",
        *(
            f"sum({name}) OVER (ORDER BY activity_day) AS {name}"
            for name in ACTIVITY_WINDOWS
        ),
    )
    return active_users.withColumn(
        "stickiness", safe_divide("daily_users", "monthly_users")
    )


def _with_session_start(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize each user's ``started``/``ended`` intervals, adding the session start as ``sitting_start``."""
    user_window = "PARTITION BY user_id ORDER BY started"
    max_prior_end = f"max(ended) OVER ({user_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    start_expr = f"IF(started <= {max_prior_end} + INTERVAL {gap_minutes} MINUTES, NULL, started)"
    return intervals.selectExpr("*", f"{start_expr} AS opens").selectExpr(
        "*", f"max(opens) OVER ({user_window}) AS sitting_start"
    )


def viewing_sittings(
    watches: DataFrame, gap_minutes: int = 30, busy_from: int = 100_000
) -> DataFrame:
    """Group each user's plays into viewing sessions (sittings), split at gaps longer than ``gap_minutes``.

    A regular user's plays are sorted and aggregated in one task, after a single shuffle. Accounts with at least
    ``busy_from`` plays are treated as skewed keys and stay distributed: plays that start in the same ``gap_minutes``
    time bucket always share a session, so the buckets are sessionized and joined back to the plays.
    """
    minutes_expr = f"CAST(ceil(least(greatest(coalesce(watch_duration, 0), 0), {MAX_PLAY_MINUTES})) AS INT)"
    end_expr = f"watch_date + make_dt_interval(0, 0, {minutes_expr}) AS ended"
    plays = stage(
        drop_undated(watches).selectExpr(
            "user_id", "session_id", "movie_id", "watch_date AS started", end_expr
        )
    )
    skewed_users = stage(
        plays.groupBy("user_id").count().filter(f"count >= {busy_from}")
    )

    def aggregate_sessions(sessionized: DataFrame, count_template: str) -> DataFrame:
        counts = {
            "plays": count_template.format("session_id"),
            "titles": count_template.format("movie_id"),
        }
        return sessionized.groupBy("user_id", "sitting_start").agg(
            *named_exprs(sitting_end="max(ended)", **counts)
        )

    regular_plays = _with_session_start(
        plays.join(skewed_users, "user_id", "left_anti"), gap_minutes
    )
    skewed_plays = plays.join(skewed_users, "user_id", "left_semi").withColumn(
        "slot", time_bucket("started", 60 * gap_minutes)
    )
    buckets = skewed_plays.groupBy("user_id", "slot").agg(
        *named_exprs(started="min(started)", ended="max(ended)")
    )
    session_starts = _with_session_start(buckets, gap_minutes).select(
        "user_id", "slot", "sitting_start"
    )
    return aggregate_sessions(
        regular_plays, "CAST(size(collect_set({})) AS BIGINT)"
    ).unionByName(
        aggregate_sessions(
            join_dimension(skewed_plays, session_starts, ["user_id", "slot"]),
            "count(DISTINCT {})",
        )
    )


def rank_trending_titles(
    watches: DataFrame, movies: DataFrame, as_of: datetime, k: int = 10
) -> DataFrame:
    """Return each week's top ``k`` titles by week-over-week viewer gain. Weeks start on Monday."""
    title_window = "OVER (PARTITION BY movie_id ORDER BY week_start)"
    weekly_viewers = (
        watches.filter(f"watch_date < {literal(as_of)}")
        .groupBy(
            *named_exprs(week_start="trunc(to_date(watch_date), 'WEEK')"), "movie_id"
        )
        .agg(*named_exprs(viewers="count(DISTINCT user_id)"))
        .selectExpr(
            "*",
            f"IF(lag(week_start) {title_window} = week_start - 7, lag(viewers) {title_window}, 0) AS previous_viewers",
        )
        .selectExpr("*", "viewers - previous_viewers AS gain")
    )
    trending = top_k(
        weekly_viewers.filter("gain > 0"), k, [desc("gain"), "movie_id"], ["week_start"]
    )
    return attach_attributes(trending, movies, "movie_id", ["title"]).selectExpr(
        "week_start",
        "movie_id",
        "place",
        "title",
        "viewers",
        "previous_viewers",
        "gain",
    )


def daily_viewing(watches: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate plays, distinct viewers, minutes and any ``extra_aggs`` per calendar day."""
    minutes_expr = "coalesce(sum(watch_duration), 0D)"
    aggs = named_exprs(
        watches="count(*)",
        viewers="count(DISTINCT user_id)",
        total_minutes=minutes_expr,
        **extra_aggs,
    )
    return (
        drop_undated(watches)
        .groupBy(*named_exprs(watch_day="to_date(watch_date)"))
        .agg(*aggs)
    )
