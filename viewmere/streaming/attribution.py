"""Streaming attribution job that matches recommendation clicks to subsequent plays."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewmere.functions.sql import literal
from viewmere.operators.cleaning import drop_null_keys
from viewmere.operators.conversions import CONVERSION_WINDOW_DAYS, match_clicks_to_plays
from viewmere.sources.batch_tables import (
    DeduplicatedTable,
    MonthlyTable,
    collect_distinct_periods,
)
from viewmere.workspace import run_concurrently

_ID_COLUMNS = {"click": "recommendation_id", "play": "session_id"}
_EVENT_COLUMNS = ("user_id", "movie_id", "day")


def union_clicks_and_plays(recommendations: DataFrame, watches: DataFrame) -> DataFrame:
    """Union the click and play streams so that they share a checkpoint. Rows with null join keys are dropped."""
    clicks = recommendations.filter("was_clicked").selectExpr(
        "'click' AS kind",
        "recommendation_id AS event_id",
        "user_id",
        "movie_id",
        "to_date(recommendation_date) AS day",
    )
    plays = watches.selectExpr(
        "'play'", "session_id", "user_id", "movie_id", "to_date(watch_date)"
    )
    return drop_null_keys(clicks.union(plays), _EVENT_COLUMNS)


def _get_days_in_window(
    events: DataFrame, start_day_sql: str, end_day_sql: str
) -> list[date]:
    return collect_distinct_periods(
        events.select("day").distinct(),
        f"explode(sequence({start_day_sql}, {end_day_sql}))",
    )


class ClickToWatchAttribution:
    """Stores every click-to-play match within the conversion window (a week by default), in either arrival order.

    New clicks are joined to stored plays within their window, and new plays to clicks from earlier batches. Each
    event is stored once and each pair is joined once, so a batch never needs to read earlier matches.
    """

    def __init__(
        self, spark: SparkSession, root: str, days: int = CONVERSION_WINDOW_DAYS
    ):
        self.spark, self.days = spark, days
        self.events = {
            event_type: DeduplicatedTable(spark, f"{root}/{event_type}s", time="day")
            for event_type in _ID_COLUMNS
        }
        self.matches = MonthlyTable(spark, f"{root}/matches", time="day")

    def _stored(
        self, event_type: str, days: list[date], exclude_batch_id: int | None = None
    ) -> DataFrame:
        events = self.events[event_type].read_months(
            sorted({day.isoformat()[:7] for day in days}), exclude_batch_id
        )
        return events.filter(f"day IN ({', '.join(map(literal, days or [None]))})")

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        def store_events(event_type: str) -> DataFrame:
            df = events.filter(f"kind = '{event_type}'").selectExpr(
                f"event_id AS {_ID_COLUMNS[event_type]}", *_EVENT_COLUMNS
            )
            return self.events[event_type].add(df, batch_id)

        new_events = run_concurrently(self.spark, _ID_COLUMNS, store_events)
        all_plays = self._stored(
            "play",
            _get_days_in_window(new_events["click"], "day", f"day + {self.days - 1}"),
        )
        prior_clicks = self._stored(
            "click",
            _get_days_in_window(new_events["play"], f"day - {self.days - 1}", "day"),
            batch_id,
        )
        new_click_matches = match_clicks_to_plays(
            new_events["click"], all_plays, self.days
        )
        self.matches.append(
            new_click_matches.union(
                match_clicks_to_plays(prior_clicks, new_events["play"], self.days)
            ),
            batch_id,
        )

    def distinct_matches(self) -> DataFrame:
        """Return distinct matches without their day. A click and play both resent with different dates count once."""
        return self.matches.read().drop("day", "month").distinct()
