"""Incrementally maintained tables. Updates are idempotent: reapplying a batch has no effect."""

from pyspark.sql import DataFrame, SparkSession

from viewmere.functions.sql import literal, named_exprs
from viewmere.operators import kpis
from viewmere.operators.cleaning import drop_null_keys
from viewmere.operators.ordering import keep_first
from viewmere.operators.usage import daily_viewing
from viewmere.schemas import USERS
from viewmere.sources.batch_tables import (
    BatchId,
    BatchTable,
    KeyedTable,
    MonthlyTable,
    TotalsTable,
    collect_distinct_periods,
)


class FirstSeenUsers:
    """Insert-only silver users table that keeps the first record seen for each user."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path)

    def start_from(self, silver_users: DataFrame) -> None:
        """Seed the table from existing silver users. They have no source file, so ``file_id`` is null."""
        self.table.append(
            silver_users.selectExpr(
                *USERS.layer_types, "CAST(NULL AS BIGINT) AS file_id"
            ),
            "start",
        )

    def merge(self, bronze_users: DataFrame, batch_id: BatchId) -> None:
        """Insert new users with their bronze values unchanged. Only ids are read from the target table."""
        valid_users = drop_null_keys(bronze_users, ["user_id"]).select(
            *USERS.layer_types, "file_id", "bronze_id"
        )
        new_users = keep_first(valid_users, ["user_id"], "bronze_id").drop("bronze_id")
        if self.table.is_started():
            new_users = new_users.join(self.table.read(), "user_id", "left_anti")
        self.table.append(new_users, batch_id)


class CurrentSessions:
    """The latest version of each viewing session, with its load dates and delivery count."""

    # The latest load date takes precedence. The other columns are tie-breakers that make the result deterministic.
    PRECEDENCE = ("load_date", "watch_duration", "watch_date", "user_id", "movie_id")

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["session_id"])

    @classmethod
    def _resolve(cls, versions: DataFrame) -> DataFrame:
        deduplicated = versions.groupBy("session_id").agg(
            *named_exprs(
                latest=f"max(struct({', '.join(cls.PRECEDENCE)}))",
                first_load_date="min(first_load_date)",
                deliveries="sum(deliveries)",
            )
        )
        latest_columns = (
            f"latest.{name}"
            for name in (
                "user_id",
                "movie_id",
                "watch_date",
                "watch_duration",
                "load_date",
            )
        )
        return deduplicated.selectExpr(
            "session_id", *latest_columns, "first_load_date", "deliveries"
        )

    def apply(self, watches: DataFrame, batch_id: BatchId) -> None:
        """Upsert a batch of sessions by ``session_id``."""
        versions = watches.selectExpr(
            "*", "load_date AS first_load_date", "1L AS deliveries"
        )
        self.table.upsert(self._resolve(versions), batch_id, self._resolve)


class RunningContentKpis:
    """Running totals per title, updated with each batch and used to compute current content KPIs.

    Scores are computed on read because they depend on table-wide maxima: one batch could change all of them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.totals = TotalsTable(
            spark, path, ["movie_id"], last_load_date="max(last_load_date)"
        )

    def apply(self, watches: DataFrame, reviews: DataFrame, batch_id: BatchId) -> None:
        """Add a batch of silver watch events and reviews to the totals without rereading earlier batches."""
        watch_totals = kpis.aggregate_watch_totals(
            watches, "movie_id", last_watched="max(load_date)"
        )
        review_totals = kpis.aggregate_review_totals(
            reviews, last_reviewed="max(load_date)"
        )
        totals = watch_totals.join(review_totals, "movie_id", "full").selectExpr(
            "* EXCEPT (last_watched, last_reviewed)",
            "greatest(last_watched, last_reviewed) AS last_load_date",
        )
        self.totals.upsert(totals, batch_id)

    def kpis(self, movies: DataFrame) -> DataFrame:
        """Return the content KPIs for all ``movies``, with each title's latest load date."""
        totals = self.totals.read()
        scored = kpis.score_content(movies, totals.drop("last_load_date"))
        return scored.join(
            totals.select("movie_id", "last_load_date"), "movie_id", "left"
        )


class DailyViewing:
    """Watch events partitioned by event month, with a daily summary table."""

    def __init__(self, spark: SparkSession, path: str):
        self.watches = MonthlyTable(spark, f"{path}/watches", time="watch_date")
        self.summary = KeyedTable(spark, f"{path}/daily_summary", ["watch_day"])

    def apply(self, watches: DataFrame, batch_id: BatchId) -> None:
        """Append a batch, including late-arriving events, and recompute the summary for the affected days.

        Distinct viewer counts are not additive, so those days are recomputed from their monthly partitions. Each
        summary row records the batch that last updated it and the number of events that batch added.
        """
        if self.summary.has(batch_id):
            return
        batch_id_sql = literal(str(batch_id))
        self.watches.append(
            watches.selectExpr("*", f"{batch_id_sql} AS delivery"), batch_id
        )

        affected_watches = self.watches.read_months(
            collect_distinct_periods(self.watches.read_batch(batch_id), "month")
        )
        summary = daily_viewing(
            affected_watches, added_watches=f"count_if(delivery = {batch_id_sql})"
        ).filter("added_watches > 0")
        self.summary.upsert(
            summary.selectExpr("*", f"{batch_id_sql} AS last_delivery"), batch_id
        )
