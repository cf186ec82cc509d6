"""Conversion of recommendations and searches into plays.

Matching events to plays within a time window is a range join, and joining on the user alone would produce a
Cartesian product of a heavy user's events and plays. Instead, time is split into buckets as wide as the window,
so each event is compared only with its own bucket and the next.
"""

from pyspark.sql import DataFrame

from viewmere.functions.numbers import safe_divide
from viewmere.functions.sql import named_exprs, record
from viewmere.functions.times import seconds_between, time_bucket
from viewmere.operators.cleaning import drop_null_keys, drop_undated
from viewmere.operators.joins import join_dimension
from viewmere.operators.searches import with_query_text
from viewmere.workspace import materialize, repartition_across_cores

CONVERSION_WINDOW_DAYS = 7
_SECONDS_PER_DAY = 86_400


def flag_conversions(
    recommendations: DataFrame,
    watches: DataFrame,
    window_days: int = CONVERSION_WINDOW_DAYS,
) -> DataFrame:
    """Add ``converted``: whether the user played the recommended title within ``window_days`` calendar days.

    The window includes the recommendation date. Only the last play in the recommendation's time bucket and the
    first play in the next bucket need to be checked.
    """
    plays = drop_undated(watches).withColumn(
        "own_slot", time_bucket("watch_date", window_days * _SECONDS_PER_DAY)
    )
    play_date = "to_date(watch_date)"
    null_date = "CAST(NULL AS DATE)"
    bucket_structs = (
        record(slot="own_slot", within=play_date, after=null_date),
        record(slot="own_slot - 1", within=null_date, after=play_date),
    )
    buckets = (
        plays.selectExpr(
            "user_id", "movie_id", f"inline(array({', '.join(bucket_structs)}))"
        )
        .groupBy("user_id", "movie_id", "slot")
        .agg(*named_exprs(last_within="max(within)", first_after="min(after)"))
    )
    impressions = recommendations.withColumn(
        "slot", time_bucket("recommendation_date", window_days * _SECONDS_PER_DAY)
    )
    impression_date = "to_date(recommendation_date)"
    return join_dimension(
        impressions, buckets, ["user_id", "movie_id", "slot"], "left"
    ).selectExpr(
        "* EXCEPT (slot, last_within, first_after)",
        f"coalesce(last_within >= {impression_date} OR first_after < {impression_date} + {window_days}, false) AS converted",
    )


def compare_recommenders(
    recommendations: DataFrame,
    watches: DataFrame,
    window_days: int = CONVERSION_WINDOW_DAYS,
) -> DataFrame:
    """Compute click and conversion metrics by algorithm version and recommendation type."""
    group_exprs = {
        name: f"coalesce({name}, 'unknown')"
        for name in ("algorithm_version", "recommendation_type")
    }
    return (
        flag_conversions(recommendations, watches, window_days)
        .groupBy(*named_exprs(**group_exprs))
        .agg(
            *named_exprs(impressions="count(*)", click_count="count_if(clicked = 1)"),
            safe_divide("count_if(clicked = 1)", "count(clicked)").alias(
                "click_through_rate"
            ),
            *named_exprs(
                conversions="count_if(converted)",
                conversion_rate="count_if(converted) / count(*)",
            ),
        )
    )


def compute_position_adjusted_clicks(recommendations: DataFrame) -> DataFrame:
    """Compute clicks over expected clicks (COEC) per algorithm version, using each list position's baseline rate.

    Raw click-through rate favours whichever version was shown at the top of the list. ``click_lift`` corrects for
    this position bias, and ``z_score`` is its distance from a lift of 1 in standard errors.
    """
    position_counts = materialize(
        drop_null_keys(recommendations, ["clicked", "position_in_list"])
        .groupBy(
            *named_exprs(algorithm_version="coalesce(algorithm_version, 'unknown')"),
            "position_in_list",
        )
        .agg(*named_exprs(shown="count(*)", clicks="sum(clicked)"))
    )
    baseline_rates = position_counts.groupBy("position_in_list").agg(
        *named_exprs(usual_rate="sum(clicks) / sum(shown)")
    )
    expected_clicks = "sum(shown * usual_rate)"
    return (
        join_dimension(position_counts, baseline_rates, "position_in_list")
        .groupBy("algorithm_version")
        .agg(
            *named_exprs(
                impressions="sum(shown)",
                click_count="sum(clicks)",
                expected_clicks=expected_clicks,
                click_lift=f"try_divide(sum(clicks), {expected_clicks})",
                z_score=f"try_divide(sum(clicks) - {expected_clicks}, sqrt(sum(shown * usual_rate * (1 - usual_rate))))",
            )
        )
    )


def compute_search_conversion(
    searches: DataFrame, watches: DataFrame, window_minutes: int = 30
) -> DataFrame:
    """Compute conversion rate and mean time to play per normalised query, for plays within ``window_minutes``."""
    window_seconds = 60 * window_minutes
    search_events = (
        drop_undated(with_query_text(searches), "search_date")
        .groupBy("user_id", "query_text", *named_exprs(moment="search_date"))
        .agg(*named_exprs(repeats="count(*)"))
        .withColumn("slot", time_bucket("moment", window_seconds))
    )
    plays = (
        drop_null_keys(watches, ["user_id", "watch_date"])
        .selectExpr("user_id", "watch_date AS moment")
        .distinct()
        .withColumn("own_slot", time_bucket("moment", window_seconds))
        .selectExpr(
            "user_id",
            "moment",
            "moment AS played",
            "explode(array(own_slot, own_slot - 1)) AS slot",
        )
    )
    descending_window = "PARTITION BY user_id, slot ORDER BY moment DESC"
    play_delays = (
        search_events.unionByName(plays, allowMissingColumns=True)
        .selectExpr("*", f"min(played) OVER ({descending_window}) AS next_play")
        .filter("query_text IS NOT NULL")
        .withColumn("wait", seconds_between("moment", "next_play"))
    )
    conversion_count = f"sum(IF(wait <= {window_seconds}, repeats, 0))"
    return play_delays.groupBy("query_text").agg(
        *named_exprs(
            searches="sum(repeats)",
            searchers="count(DISTINCT user_id)",
            converted=conversion_count,
            conversion_rate=f"{conversion_count} / sum(repeats)",
            avg_seconds_to_watch=f"try_divide(sum(IF(wait <= {window_seconds}, wait * repeats, 0)), {conversion_count})",
        )
    )


def match_clicks_to_plays(
    clicks: DataFrame,
    plays: DataFrame,
    window_days: int = CONVERSION_WINDOW_DAYS,
    tile_size: int = 256,
) -> DataFrame:
    """Join clicks to plays of the same user and title within ``window_days``. Both inputs need a ``day`` column.

    Each click is exploded to one row per day in its window, giving an equi-join that yields only true matches. A key
    that is skewed on both sides produces far more output than input rows, which adaptive query execution cannot
    predict. Both sides are therefore salted into tiles of about ``tile_size`` rows per side and repartitioned by tile.
    """
    join_keys = ["user_id", "movie_id", "day"]
    salted_keys = [*join_keys, "click_part", "play_part"]
    click_days = clicks.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS days_after"
    ).selectExpr(
        "recommendation_id",
        "user_id",
        "movie_id",
        "days_after",
        "day + days_after AS day",
    )
    event_keys = click_days.selectExpr(*join_keys, "true AS is_click").union(
        plays.selectExpr(*join_keys, "false")
    )
    salt_count_exprs = named_exprs(
        click_parts=f"ceil(count_if(is_click) / {tile_size})",
        play_parts=f"ceil(count_if(NOT is_click) / {tile_size})",
    )
    salt_counts = materialize(
        event_keys.groupBy(*join_keys)
        .agg(*salt_count_exprs)
        .filter("click_parts > 0 AND play_parts > 0")
    )

    def salt_events(
        events: DataFrame, id_column: str, side: str, other_side: str
    ) -> DataFrame:
        salted = join_dimension(events, salt_counts, join_keys).selectExpr(
            "* EXCEPT (click_parts, play_parts)",
            f"pmod(xxhash64({id_column}), {side}_parts) AS {side}_part",
            f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
        )
        return repartition_across_cores(salted, *salted_keys)

    salted_clicks = salt_events(click_days, "recommendation_id", "click", "play")
    salted_plays = salt_events(plays, "session_id", "play", "click")
    return salted_clicks.join(salted_plays, salted_keys).select(
        "recommendation_id", "session_id", *join_keys, "days_after"
    )
