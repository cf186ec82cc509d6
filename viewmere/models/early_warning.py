"""Predict which current subscribers will cancel soon.

Training uses point-in-time subscriber snapshots at several earlier cut-offs, each labelled with cancellations in the
following horizon. All training label windows end by the prediction cut-off, so no future data leaks into the model.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from viewmere.functions.sql import literal, named_exprs
from viewmere.models.churn import assemble_features, with_probability
from viewmere.workspace import materialize

RECENT_DAYS = (14, 30, 60, 120)

_SNAPSHOT_KEYS = ["user_id", "cut_off"]
# Do not add the account's activity flag, last payment, plan or spend: they hold current state and would leak future data.
_DEMOGRAPHICS = ("age", "household_size")
_NUMERIC_FEATURES = {
    "has_watched": "IF(plays IS NULL, 0, 1)",
    "log_plays": "log1p(plays)",
    **{f"log_plays_{days}": f"log1p(plays_{days})" for days in RECENT_DAYS},
    "log_idle_days": "log1p(plays_days_ago)",
    "completion_rate": "completion_rate",
    **{f"failed_{days}": f"least(failures_{days}, 1)" for days in RECENT_DAYS},
    "log_failures": "log1p(failures)",
    "log_tenure_days": "log1p(tenure_days)",
    "log_days_on_plan": "log1p(days_on_plan)",
    "log_earlier_cancels": "log1p(earlier_cancels)",
    "has_age": "IF(age IS NULL, 0, 1)",
    **{name: name for name in _DEMOGRAPHICS},
}


class Records(NamedTuple):
    """Input tables: silver users, subscription periods, watch events, and failed payments dated by ``event_at``."""

    users: DataFrame
    periods: DataFrame
    watches: DataFrame
    failures: DataFrame


def _expand_by_cut_off(
    df: DataFrame, time_column: str, cut_offs: Sequence[date]
) -> DataFrame:
    """Repeat each row for every later ``cut_off``, adding its age in calendar days at that cut-off as ``days_ago``."""
    exploded = df.selectExpr("*", f"explode({literal(cut_offs)}) AS cut_off").filter(
        f"to_date({time_column}) < cut_off"
    )
    return exploded.selectExpr(
        "*", f"datediff(cut_off, to_date({time_column})) AS days_ago"
    )


def _aggregate_recent_activity(
    events: DataFrame, prefix: str, **extra_aggs: str
) -> DataFrame:
    aggs = {f"{prefix}_{days}": f"count_if(days_ago <= {days})" for days in RECENT_DAYS}
    aggs |= {prefix: "count(*)", f"{prefix}_days_ago": "min(days_ago)"}
    return events.groupBy(*_SNAPSHOT_KEYS).agg(*named_exprs(**aggs, **extra_aggs))


def build_subscriber_snapshots(
    records: Records, cut_offs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Return each cut-off's active subscribers with their plan, ``features`` and ``cancelled`` label for the horizon."""
    has_started = "to_date(valid_from) < cut_off"
    days_to_end = "datediff(to_date(valid_to), cut_off)"
    is_active = f"{has_started} AND coalesce({days_to_end} >= 0, true)"
    periods = records.periods.selectExpr(
        "*", f"explode({literal(cut_offs)}) AS cut_off"
    )
    subscribers = periods.groupBy(*_SNAPSHOT_KEYS).agg(
        *named_exprs(
            subscription_type=f"max(IF({is_active}, subscription_type, NULL))",
            cancelled=f"count_if(end_reason = 'cancel' AND {days_to_end} BETWEEN 0 AND {horizon_days - 1}) > 0",
            earlier_cancels=f"count_if(end_reason = 'cancel' AND {days_to_end} < 0)",
            tenure_days="datediff(cut_off, to_date(min(valid_from)))",
            days_on_plan=f"min(IF({has_started}, datediff(cut_off, to_date(valid_from)), NULL))",
        )
    )
    watch_stats = _aggregate_recent_activity(
        _expand_by_cut_off(records.watches, "watch_date", cut_offs),
        "plays",
        completion_rate="avg(completed)",
    )
    enriched = (
        subscribers.filter("subscription_type IS NOT NULL")
        .join(watch_stats, _SNAPSHOT_KEYS, "left")
        .join(
            _aggregate_recent_activity(
                _expand_by_cut_off(records.failures, "event_at", cut_offs), "failures"
            ),
            _SNAPSHOT_KEYS,
            "left",
        )
        .join(records.users.select("user_id", *_DEMOGRAPHICS), "user_id", "left")
    )
    return assemble_features(
        enriched,
        [*_SNAPSHOT_KEYS, "subscription_type", "cancelled"],
        _NUMERIC_FEATURES,
        ["subscription_type"],
    )


def predict_cancellations(
    records: Records, cut_off: date, horizon_days: int = 90, n_windows: int = 5
) -> DataFrame:
    """Predict ``cancel_probability`` for subscribers at ``cut_off``, training on the previous ``n_windows`` horizons."""
    cut_offs = [cut_off - timedelta(horizon_days * lag) for lag in range(n_windows + 1)]
    snapshots = materialize(build_subscriber_snapshots(records, cut_offs, horizon_days))
    training = snapshots.filter(f"cut_off < {literal(cut_off)}").selectExpr(
        "double(cancelled) AS label", "features"
    )
    scored = with_probability(
        snapshots.filter(f"cut_off = {literal(cut_off)}"),
        training,
        "cancel_probability",
    )
    return scored.select(
        "user_id", "subscription_type", "cancelled", "cancel_probability"
    )
