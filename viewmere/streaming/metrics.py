"""Streaming jobs that maintain running aggregates of plays."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession

from viewmere.config import THRESHOLDS, QualityThresholds
from viewmere.functions.sql import literal, named_exprs, record
from viewmere.functions.times import hour_start
from viewmere.operators import kpis
from viewmere.operators.cleaning import clean_log, drop_undated, watch_detail
from viewmere.operators.conform import nan_to_null, to_layer_schema
from viewmere.operators.joins import attach_metrics
from viewmere.schemas import WATCH_HISTORY
from viewmere.sources.batch_tables import DeduplicatedTable, KeyedTable, TotalsTable

log = logging.getLogger(__name__)


class UserEngagement:
    """Upserts each micro-batch into per-user running totals. Unknown users are filtered out at read time."""

    def __init__(
        self, spark: SparkSession, root: str, users: DataFrame, movies: DataFrame
    ):
        self.users, self.movies = users, movies
        self.totals = TotalsTable(spark, f"{root}/user_totals", ["user_id"])

    def __call__(self, watches: DataFrame, batch_id: int) -> None:
        plays = clean_log(
            to_layer_schema(watches, WATCH_HISTORY),
            WATCH_HISTORY,
            {"movies": self.movies},
        )
        self.totals.upsert(kpis.aggregate_watch_totals(plays, "user_id"), batch_id)

    def kpis(self) -> DataFrame:
        """Return engagement KPIs for every user, with scores normalized by the current maximum values."""
        return kpis.score_engagement(self.users, self.totals.read())


class HourlyGenreActivity:
    """Aggregates plays, minutes and completions by hour and genre. Late plays update their event-time hour."""

    def __init__(
        self, spark: SparkSession, root: str, users: DataFrame, movies: DataFrame
    ):
        self.users, self.movies = users, movies
        self.table = TotalsTable(
            spark, f"{root}/hourly_genre_activity", ["hour_start", "genre"]
        )

    def __call__(self, watches: DataFrame, batch_id: int) -> None:
        plays = watch_detail(
            drop_undated(to_layer_schema(watches, WATCH_HISTORY)),
            self.users,
            self.movies,
        )
        grouped_plays = plays.groupBy(
            hour_start("watch_date").alias("hour_start"),
            *named_exprs(genre="coalesce(genre, 'unknown')"),
        )
        agg_exprs = named_exprs(
            watches="count(*)",
            total_minutes="coalesce(sum(watch_duration), 0D)",
            completed_watches="sum(completed)",
        )
        self.table.upsert(grouped_plays.agg(*agg_exprs), batch_id)


def log_alerts(deliveries: list[Row]) -> None:
    """Log a single warning for the deliveries that exceed a quality threshold."""
    latest_load_date = max(delivery.load_date for delivery in deliveries)
    log.warning(
        "%d deliveries of plays breach a quality threshold, most recently that of %s",
        len(deliveries),
        latest_load_date,
    )


class DeliveryMonitor:
    """Tracks null and duplicate counts for each daily delivery and alerts when they exceed their thresholds.

    A delivery may span micro-batches, so row fingerprints are stored to detect duplicates in later batches.
    ``alert`` receives one row per daily delivery that the micro-batch updated and that breaches a threshold.
    """

    WATCHED_COLUMNS = ("user_id", "movie_id", "watch_date", "watch_duration_minutes")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        thresholds: QualityThresholds = THRESHOLDS,
        alert: Callable[[list[Row]], None] = log_alerts,
    ):
        self.thresholds, self.alert = thresholds, alert
        self.seen = DeduplicatedTable(spark, f"{root}/seen_rows", time="load_date")
        self.table = KeyedTable(spark, f"{root}/delivery_quality", ["load_date"])

    def __call__(self, watches: DataFrame, batch_id: int) -> None:
        batch_df = nan_to_null(watches)
        deduplicated_df = self.seen.add(batch_df, batch_id, keep=["load_date"])
        null_count_exprs = {
            f"missing_{name}": f"count_if({name} IS NULL)"
            for name in self.WATCHED_COLUMNS
        }
        counts = attach_metrics(
            batch_df.groupBy("load_date").agg(
                *named_exprs(total_records="count(*)", **null_count_exprs)
            ),
            deduplicated_df.groupBy("load_date").agg(
                *named_exprs(distinct_records="count(*)")
            ),
            "load_date",
        )
        self.table.upsert(self._assess(counts), batch_id, self._assess)
        if (
            breaches := self.table.read_batch(batch_id)
            .filter("missing_alert OR duplicate_alert")
            .collect()
        ):
            self.alert(breaches)

    def _assess(self, counts: DataFrame) -> DataFrame:
        """Sum the counts for each delivery and check the totals against the thresholds."""
        count_columns = [
            "total_records",
            "distinct_records",
            *(f"missing_{name}" for name in self.WATCHED_COLUMNS),
        ]
        null_count_structs = ", ".join(
            record(cells=f"missing_{name}", priority=str(-position), name=literal(name))
            for position, name in enumerate(self.WATCHED_COLUMNS)
        )
        return (
            counts.groupBy("load_date")
            .agg(*named_exprs(**{name: f"sum({name})" for name in count_columns}))
            .selectExpr(
                "*",
                f"greatest({null_count_structs}) AS worst",
                "total_records - distinct_records AS total_duplicates",
            )
            .selectExpr(
                "* EXCEPT (worst)",
                "worst.name AS worst_column",
                "100D * worst.cells / total_records AS missing_percentage",
                f"100 * worst.cells > {self.thresholds.missing_percentage} * total_records AS missing_alert",
                f"100 * total_duplicates > {self.thresholds.duplicate_percentage} * total_records AS duplicate_alert",
            )
        )
