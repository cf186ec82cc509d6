"""Audience analytics: recent activity, customer value, viewing preferences and churn factors."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from viewmere.functions.sql import literal, named_exprs
from viewmere.functions.times import whole_days_between
from viewmere.operators.joins import attach_metrics, attach_summary, join_dimension
from viewmere.operators.ordering import running_total
from viewmere.operators.quantiles import MEDIAN, exact_quantiles
from viewmere.operators.reshape import stack_columns
from viewmere.workspace import materialize, stage

RFM_SCORE_BINS = 5
# Ranking expressions for the RFM metrics. Recency is negated so that higher is always better.
_RFM_RANK_EXPRS = {"r": "-recency_days", "f": "frequency", "m": "monetary"}


def compute_recent_activity(
    users: DataFrame,
    watches: DataFrame,
    searches: DataFrame,
    reviews: DataFrame,
    recommendations: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Aggregate each user's plays, searches, reviews and clicks before ``as_of``. ``watches`` must include ``genre``.

    Each log is aggregated to one row per user before joining.
    """

    def build_lookback_filter(time_col: str, days: int) -> str:
        return f"{time_col} >= {literal(as_of - timedelta(days=days))} AND {time_col} < {literal(as_of)}"

    def count_per_user(events: DataFrame, condition: str, output_col: str) -> DataFrame:
        return (
            events.filter(condition)
            .groupBy("user_id")
            .agg(*named_exprs(**{output_col: "count(*)"}))
        )

    by_genre = (
        watches.filter(f"watch_date < {literal(as_of)}")
        .groupBy("user_id", "genre")
        .agg(
            *named_exprs(
                plays="count(*)",
                plays_30d=f"count_if({build_lookback_filter('watch_date', 30)})",
                plays_90d=f"count_if({build_lookback_filter('watch_date', 90)})",
                minutes=f"sum(IF({build_lookback_filter('watch_date', 90)}, watch_duration, NULL))",
                latest="max(watch_date)",
            )
        )
    )
    watch_metrics = by_genre.groupBy("user_id").agg(
        *named_exprs(
            watches_30d="sum(plays_30d)",
            watches_90d="sum(plays_90d)",
            minutes_90d="sum(minutes)",
            genres_90d="count_if(genre IS NOT NULL AND plays_90d > 0)",
            last_watch="max(latest)",
            favorite_genre="min(IF(genre IS NULL, NULL, struct(-plays AS rank, genre))).genre",
        )
    )
    activity = users.select("user_id")
    for metrics in (
        watch_metrics,
        count_per_user(
            searches, build_lookback_filter("search_date", 90), "searches_90d"
        ),
        count_per_user(
            reviews, build_lookback_filter("review_date", 90), "reviews_90d"
        ),
        count_per_user(
            recommendations,
            f"clicked = 1 AND {build_lookback_filter('recommendation_date', 90)}",
            "clicks_90d",
        ),
    ):
        activity = attach_metrics(activity, metrics, "user_id")
    with_recency = activity.withColumn(
        "days_since_last_watch", whole_days_between("last_watch", literal(as_of))
    )
    return with_recency.selectExpr(
        "* EXCEPT (last_watch, favorite_genre)", "favorite_genre"
    )


def compute_churn_factors(users: DataFrame, watches: DataFrame) -> DataFrame:
    """Compute churn rate and lift over the overall rate for each level of plan, country, device, age and activity."""
    labelled = users.filter("is_active IS NOT NULL")
    profiles = attach_metrics(
        labelled,
        watches.groupBy("user_id").agg(*named_exprs(plays="count(*)")),
        "user_id",
    ).selectExpr(
        "is_active",
        "subscription_type AS plan",
        "country",
        "primary_device AS device",
        "floor(age / 10) * 10 AS age",
        "CASE WHEN plays = 0 THEN '0' WHEN plays < 10 THEN '1-9' WHEN plays < 100 THEN '10-99' ELSE '100+' END "
        "AS watches",
    )
    churn_by_level = (
        stack_columns(
            profiles,
            ["plan", "country", "device", "age", "watches"],
            "string",
            keep=["is_active"],
        )
        .groupBy(
            *named_exprs(
                factor="column_name", factor_level="coalesce(value, 'unknown')"
            )
        )
        .agg(
            *named_exprs(user_count="count(*)", churned_users="count_if(NOT is_active)")
        )
        .selectExpr("*", "churned_users / user_count AS churn_rate")
    )
    overall_churn = labelled.selectExpr("avg(IF(is_active, 0, 1)) AS overall")
    return attach_summary(churn_by_level, overall_churn).selectExpr(
        "* EXCEPT (overall)", "try_divide(churn_rate, overall) AS lift"
    )


def compute_subscription_survival(users: DataFrame, as_of: datetime) -> DataFrame:
    """Compute Kaplan-Meier subscription survival by plan and tenure month.

    A cancelled subscription ends at its last payment. An active one is right-censored at ``as_of``, so it counts
    as ``at_risk`` only for the months it has reached by then. Months are 30 days long; those with no cancelled or
    censored subscriptions are omitted.
    """
    as_of_sql = literal(as_of)
    end_date_sql = f"IF(is_active OR last_payment_date > {as_of_sql}, {as_of_sql}, last_payment_date)"
    plan_window = "PARTITION BY subscription_type ORDER BY tenure_month"
    return (
        users.withColumn("days", whole_days_between("join_date", end_date_sql))
        .filter("is_active IS NOT NULL AND days >= 0")
        .groupBy(
            *named_exprs(
                subscription_type="coalesce(subscription_type, 'unknown')",
                tenure_month="days div 30",
            )
        )
        .agg(
            *named_exprs(
                cancelled="count_if(NOT is_active)", still_running="count_if(is_active)"
            )
        )
        .selectExpr(
            "*", f"sum(cancelled + still_running) OVER ({plan_window} DESC) AS at_risk"
        )
        .selectExpr(
            "*",
            f"IF(cancelled = at_risk, 0D, exp(sum(ln(1 - cancelled / at_risk)) OVER ({plan_window}))) AS survival",
        )
    )


def compute_genre_preferences(watch_detail: DataFrame) -> DataFrame:
    """Compute each genre's share of plays by age decade and gender, and its lift over the genre's overall share."""
    counts = materialize(
        watch_detail.filter(
            "age IS NOT NULL AND gender IS NOT NULL AND genre IS NOT NULL"
        )
        .groupBy(
            *named_exprs(age_decade="CAST(floor(age / 10) * 10 AS INT)"),
            "gender",
            "genre",
        )
        .agg(*named_exprs(watches="count(*)", viewers="count(DISTINCT user_id)"))
    )
    with_totals = attach_summary(counts, counts.selectExpr("sum(watches) AS of_all"))
    for name, keys in {
        "of_group": ["age_decade", "gender"],
        "of_genre": ["genre"],
    }.items():
        with_totals = join_dimension(
            with_totals,
            counts.groupBy(*keys).agg(*named_exprs(**{name: "sum(watches)"})),
            keys,
        )
    return with_totals.selectExpr(
        *counts.columns,
        "watches / of_group AS genre_share",
        "(watches / of_group) / (of_genre / of_all) AS lift",
    )


def summarize_device_usage(watch_detail: DataFrame) -> DataFrame:
    """Aggregate plays, viewers, watch duration, and completion, download and primary-device rates by device type."""
    plays = watch_detail.filter("device_type IS NOT NULL")
    # Pre-aggregate by viewer and by duration so that one scan serves both the distinct count and the exact median.
    aggregates = materialize(
        plays.groupingSets(
            [["device_type", "user_id"], ["device_type", "watch_duration"]],
            "device_type",
            "user_id",
            "watch_duration",
        ).agg(
            *named_exprs(
                plays="count(*)",
                completed="sum(completed)",
                downloads="count_if(is_download)",
                download_known="count(is_download)",
                on_primary="count_if(primary_device = device_type)",
            )
        )
    )
    by_duration = aggregates.filter("user_id IS NULL")
    rates = by_duration.groupBy("device_type").agg(
        *named_exprs(
            watches="sum(plays)",
            avg_duration="sum(watch_duration * plays) / sum(IF(watch_duration IS NULL, NULL, plays))",
            completion_rate="sum(completed) / sum(plays)",
            download_rate="try_divide(sum(downloads), sum(download_known))",
            primary_device_rate="sum(on_primary) / sum(plays)",
        )
    )
    viewers = aggregates.groupBy("device_type").agg(
        *named_exprs(viewers="count(user_id)")
    )
    medians = exact_quantiles(
        by_duration, "watch_duration", MEDIAN, ["device_type"], weight="plays"
    )
    return (
        rates.join(viewers, "device_type")
        .join(medians, "device_type", "left")
        .selectExpr(
            "device_type",
            "watches",
            "viewers",
            "avg_duration",
            "median AS median_duration",
            "completion_rate",
            "download_rate",
            "primary_device_rate",
        )
    )


def assign_rfm_segments(
    users: DataFrame, watches: DataFrame, as_of: datetime
) -> DataFrame:
    """Score each viewer from 1 to 5 on recency, frequency and spend, based on the share of viewers ranked lower.

    Only distinct values are ranked, so ties get the same score and add no ranking cost.
    """
    watch_metrics = (
        watches.filter(f"watch_date < {literal(as_of)}")
        .groupBy("user_id")
        .agg(*named_exprs(last_watch="max(watch_date)", frequency="count(*)"))
    )
    viewers = materialize(
        watch_metrics.join(
            users.selectExpr("user_id", "monthly_spend AS monetary"), "user_id"
        )
        .withColumn("recency_days", whole_days_between("last_watch", literal(as_of)))
        .selectExpr("user_id", "recency_days", "frequency", "monetary")
    )
    rfm = viewers.selectExpr(
        "*",
        *(
            f"CAST({expr} AS DOUBLE) AS {name}"
            for name, expr in _RFM_RANK_EXPRS.items()
        ),
    )
    unpivoted = stack_columns(rfm, list(_RFM_RANK_EXPRS), "double")
    counts = (
        unpivoted.filter("value IS NOT NULL").groupBy("column_name", "value").count()
    )
    scores = stage(
        running_total(counts, "count", ["value"], ["column_name"]).selectExpr(
            "column_name",
            "value",
            f"CAST(1 + {RFM_SCORE_BINS} * weight_before div weight_total AS INT) AS grade",
        )
    )
    for metric in _RFM_RANK_EXPRS:
        score_lookup = scores.filter(f"column_name = '{metric}'").selectExpr(
            f"value AS {metric}", f"grade AS {metric}_score"
        )
        rfm = rfm.join(score_lookup, metric, "left")
    return rfm.selectExpr(
        *viewers.columns,
        "r_score",
        "f_score",
        "m_score",
        "concat(r_score, f_score, coalesce(m_score, 0)) AS segment",
    )
