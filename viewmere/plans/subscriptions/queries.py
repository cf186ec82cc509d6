"""Jobs over ``subscription_events``, the ledger of starts, plan changes, cancellations and failed payments."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewmere.config import DEFAULT_AS_OF
from viewmere.operators.batches import build_batch_predicates, apply_batches_with_replay
from viewmere.operators.subscriptions import (
    compute_monthly_plan_metrics,
    derive_plan_states,
)
from viewmere.plans.dataset import Dataset
from viewmere.plans.lake.run import LakeRun
from viewmere.plans.subscriptions.history import SubscriptionHistory
from viewmere.workspace import generate_unique_path


def subscription_history_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    batches: int = 3,
) -> DataFrame:
    """Incrementally build each account's plan history, handling late, duplicate and corrected billing events."""
    dataset = Dataset(spark, data_dir)
    history = SubscriptionHistory(
        spark, out_dir or generate_unique_path(spark, "subscriptions")
    )
    events_df = dataset.raw("subscription_events")
    users_df = dataset.raw("users")
    apply_batches_with_replay(
        build_batch_predicates(events_df, "load_date", batches),
        lambda predicate, batch_id: history.apply(
            derive_plan_states(events_df.filter(predicate), users_df, as_of), batch_id
        ),
    )
    return history.periods()


def gold_plan_monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    first_month: date = date(2024, 1, 1),
) -> DataFrame:
    """Write monthly metrics per plan: subscribers gained and lost, churn, and viewing by subscribers at the time."""
    dataset = Dataset(spark, data_dir, as_of)
    last_month = (as_of - timedelta.resolution).date().replace(day=1)
    metrics_df = compute_monthly_plan_metrics(
        dataset.subscription_periods(),
        dataset.watches("users"),
        first_month,
        last_month,
    )
    return LakeRun.start(spark, out_dir, as_of).produce(
        "gold", "plan_monthly_metrics", lambda: metrics_df
    )
