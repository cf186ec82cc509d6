"""Persisted subscription history, updated incrementally from batches of billing events."""

from pyspark.sql import DataFrame, SparkSession

from viewmere.operators.subscriptions import (
    STATE_COLUMNS,
    extract_plan_periods,
    build_timeline,
)
from viewmere.sources.batch_tables import BatchId, KeyedTable
from viewmere.workspace import materialize


class SubscriptionHistory:
    """History table with one row per user and event time. Each row also holds the period starting at that time.

    A late event that splits, shortens or merges periods therefore needs only upserts, never deletes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["user_id", "event_at"])

    def apply(self, states_df: DataFrame, batch_id: BatchId) -> None:
        """Rebuild timelines for the users in a batch of ``derive_plan_states`` output and upsert the changed rows."""
        if self.table.has(batch_id):
            return
        if self.table.is_started():
            states_df = materialize(states_df)
            existing_df = materialize(
                self.table.current_rows_of(states_df.select("user_id").distinct())
            )
            changed_df = build_timeline(
                states_df.unionByName(existing_df.select(*STATE_COLUMNS))
            ).exceptAll(existing_df)
        else:
            changed_df = build_timeline(states_df)
        self.table.upsert(changed_df, batch_id)

    def periods(self) -> DataFrame:
        """Return each user's stored plan periods."""
        return extract_plan_periods(self.table.read())
