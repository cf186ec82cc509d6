"""Derive each account's plan history from billing events and compute subscription metrics from it."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from viewmere.functions.sql import literal, named_exprs, record
from viewmere.functions.times import month_start
from viewmere.operators.joins import enforce_foreign_keys
from viewmere.operators.ordering import add_nearest_value
from viewmere.workspace import materialize

STATE_COLUMNS = ("user_id", "event_at", "entry_no", "plan")


def derive_plan_states(
    events: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Return start, change and cancel events for known users before ``as_of``, with the resulting ``plan``.

    ``plan`` is null after a cancellation, and ``unknown`` after a start or change event that has no plan.
    """
    plan_events = events.filter(
        f"event_at < {literal(as_of)} AND event_type IN ('start', 'change', 'cancel')"
    )
    plan_expr = "IF(event_type = 'cancel', NULL, coalesce(plan, 'unknown')) AS plan"
    return enforce_foreign_keys(
        plan_events.selectExpr(*STATE_COLUMNS[:-1], plan_expr), {"user_id": users}
    )


def build_timeline(states: DataFrame) -> DataFrame:
    """Keep the latest entry per user and timestamp, setting ``opens`` and the period end on those that start a period.

    ``states`` must hold the full :func:`derive_plan_states` history of each user it includes. Entries that leave the
    plan unchanged start no period but are retained, since a late-arriving earlier event could turn them into changes.
    """
    latest_states = states.groupBy("user_id", "event_at").agg(
        *named_exprs(entry_no="max(entry_no)", plan="max_by(plan, entry_no)")
    )
    with_previous_plan = materialize(
        add_nearest_value(
            latest_states, "struct(plan)", "user_id", ["event_at"], "before"
        )
    )
    change_expr = "IF(plan <=> before.plan, NULL, struct(event_at, plan))"
    with_next_change = add_nearest_value(
        with_previous_plan, change_expr, "user_id", ["event_at"], "next", later=True
    )
    return with_next_change.selectExpr(
        "*", "plan IS NOT NULL AND NOT plan <=> before.plan AS opens"
    ).selectExpr(
        *STATE_COLUMNS,
        "opens",
        "IF(opens, next.event_at, NULL) AS valid_to",
        "CASE WHEN opens AND next IS NOT NULL THEN IF(next.plan IS NULL, 'cancel', 'change') END AS end_reason",
    )


def extract_plan_periods(timeline: DataFrame) -> DataFrame:
    """Extract plan periods from :func:`build_timeline` output. ``valid_from`` is inclusive; open periods have no end."""
    return timeline.filter("opens").selectExpr(
        "user_id",
        "event_at AS valid_from",
        "valid_to",
        "plan AS subscription_type",
        "end_reason",
    )


def _join_plays_to_plans(periods: DataFrame, watches: DataFrame) -> DataFrame:
    """As-of join play counts to the plan active at each timestamp, in one time-ordered pass over both inputs."""
    boundaries = periods.selectExpr(
        "user_id",
        "stack(2, valid_from, 1, subscription_type, valid_to, 0, NULL) AS (moment, turn, plan)",
        "0L AS plays",
    )
    plays = watches.groupBy("user_id", *named_exprs(moment="watch_date")).agg(
        *named_exprs(turn="2", plays="count(*)")
    )
    events = boundaries.filter("moment IS NOT NULL").unionByName(
        plays, allowMissingColumns=True
    )
    with_active_plan = add_nearest_value(
        events,
        "IF(plays = 0, struct(plan), NULL)",
        "user_id",
        ["moment", "turn"],
        "held",
    )
    return with_active_plan.filter("plays > 0 AND held.plan IS NOT NULL").selectExpr(
        "*", "held.plan AS subscription_type"
    )


def compute_monthly_plan_metrics(
    periods: DataFrame, watches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute opening and closing subscribers, gains, losses, churn rate and viewing activity per month and plan."""
    first_month_sql = literal(first_month)
    last_month_sql = literal(last_month)
    keys = ["month_start", "subscription_type"]
    transition_structs = (
        record(moment="valid_from", move="'gain'"),
        record(moment="valid_to", move="end_reason"),
    )
    transition_metrics = {
        "gained": "gain",
        "cancelled": "cancel",
        "switched_out": "change",
    }
    transition_counts = (
        periods.selectExpr(
            "subscription_type", f"inline(array({', '.join(transition_structs)}))"
        )
        .filter("moment IS NOT NULL")
        .withColumn(
            "month_start",
            month_start(f"greatest(to_date(moment), {first_month_sql} - 1)"),
        )
        .groupBy(*keys)
        .agg(
            *named_exprs(
                **{
                    name: f"count_if(move = '{transition}')"
                    for name, transition in transition_metrics.items()
                }
            )
        )
    )
    watches_in_range = watches.filter(
        f"watch_date >= {first_month_sql} AND watch_date < add_months({last_month_sql}, 1)"
    )
    viewing = (
        _join_plays_to_plans(periods, watches_in_range)
        .withColumn("month_start", month_start("moment"))
        .groupBy(*keys)
    )
    viewing = viewing.agg(
        *named_exprs(watches="sum(plays)", viewers="count(DISTINCT user_id)")
    )

    # All earlier history is bucketed into the month before first_month to seed the running total.
    months_expr = f"explode(sequence(add_months({first_month_sql}, -1), {last_month_sql}, INTERVAL 1 MONTH)) AS month_start"
    plan_month_spine = (
        periods.select("subscription_type").distinct().selectExpr("*", months_expr)
    )
    net_change_expr = "gained - cancelled - switched_out"
    running_total_expr = f"sum({net_change_expr}) OVER (PARTITION BY subscription_type ORDER BY month_start)"
    return (
        plan_month_spine.join(transition_counts, keys, "left")
        .join(viewing, keys, "left")
        .fillna(0)
        .selectExpr("*", f"{running_total_expr} AS closing_subscribers")
        .filter(f"month_start >= {first_month_sql}")
        .selectExpr(
            *keys,
            f"closing_subscribers - ({net_change_expr}) AS opening_subscribers",
            *transition_metrics,
            "closing_subscribers",
            "try_divide(cancelled, closing_subscribers + cancelled + switched_out) AS churn_rate",
            "watches",
            "viewers",
        )
    )
