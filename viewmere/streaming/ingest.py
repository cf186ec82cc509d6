"""Streaming ingestion jobs for the bronze and silver layers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewmere.functions.sql import named_exprs
from viewmere.operators import conform
from viewmere.operators.joins import attach_metrics, join_dimension
from viewmere.operators.reshape import union_all
from viewmere.operators.validation import flag_known_keys
from viewmere.plans.ingest.deliveries import CsvDelivery
from viewmere.schemas import SOURCES, WATCH_HISTORY
from viewmere.sources.batch_tables import BatchTable, DeduplicatedTable
from viewmere.workspace import run_concurrently, materialize

# Each micro-batch gets its own record ID range, so IDs are unique without a shared counter.
_IDS_PER_BATCH = 2**40


class BronzeIngest:
    """Loads landed CSV files into one bronze table per source.

    Every file is logged with its status. The log also keeps the contents of rejected files so they can be repaired.
    """

    def __init__(
        self, spark: SparkSession, root: str, lookups: conform.Lookups, as_of: datetime
    ):
        self.spark = spark
        self.lookups = lookups
        self.as_of = as_of
        self.tables = {
            name: BatchTable(spark, f"{root}/bronze/{name}") for name in SOURCES
        }
        self.file_log = BatchTable(spark, f"{root}/file_log")

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        if self.file_log.has(batch_id):
            return
        # Spark cleans up checkpoints automatically; staged tables would accumulate for the lifetime of the stream.
        delivery = CsvDelivery(
            files, first_id=batch_id * _IDS_PER_BATCH, keep=materialize
        )

        def load_source(name: str) -> None:
            self.tables[name].append(
                delivery.bronze(SOURCES[name], self.lookups, self.as_of), batch_id
            )

        run_concurrently(self.spark, SOURCES, load_source)
        statuses = delivery.files.select("file_id", "source_name", "status", "problem")
        rejected_files = files.join(
            statuses.filter("status != 'loaded'"), "file_id", "left_semi"
        )
        rejected_bodies = rejected_files.selectExpr("file_id", "body AS rejected_body")
        self.file_log.append(
            statuses.join(rejected_bodies, "file_id", "left"), batch_id
        )

    def stored_files(self) -> DataFrame:
        """Return every processed file with its status and its record count in the bronze tables."""
        records = union_all(
            table.read().select("file_id") for table in self.tables.values()
        )
        counts = records.groupBy("file_id").agg(*named_exprs(rows_stored="count(*)"))
        return attach_metrics(
            self.file_log.read().select("file_id", "source_name", "status"),
            counts,
            "file_id",
        )


class SilverWatchesSink:
    """Appends plays with known user and movie IDs to silver, and quarantines the rest with a rejection reason."""

    def __init__(
        self, spark: SparkSession, root: str, users: DataFrame, movies: DataFrame
    ):
        self.users = users
        self.runtimes = movies.selectExpr(
            "movie_id", "duration AS runtime", "true AS known_movie_id"
        )
        self.silver = BatchTable(spark, f"{root}/silver/watch_history")
        self.quarantine = BatchTable(spark, f"{root}/quarantine/watch_history")

    def __call__(self, watches: DataFrame, batch_id: int) -> None:
        typed_df = conform.to_layer_schema(watches, WATCH_HISTORY)
        flagged_df = flag_known_keys(
            join_dimension(typed_df, self.runtimes, "movie_id", "left"),
            {"user_id": self.users},
        )
        reason_sql = """CASE
            WHEN user_id IS NULL OR movie_id IS NULL THEN 'null_key'
            WHEN NOT known_user_id THEN 'unknown_user'
            WHEN known_movie_id IS NULL THEN 'unknown_movie'
        END"""
        enriched_df = conform.derive_completed(flagged_df, "runtime")
        classified_df = materialize(
            enriched_df.selectExpr(
                *typed_df.columns, "completed", f"{reason_sql} AS reason"
            )
        )
        self.silver.append(
            classified_df.filter("reason IS NULL").drop("reason"), batch_id
        )
        self.quarantine.append(
            classified_df.filter("reason IS NOT NULL").drop("completed"), batch_id
        )

    def outcomes(self) -> DataFrame:
        """Union the silver and quarantine tables, setting ``outcome`` to ``silver`` or the rejection reason."""
        accepted_df = self.silver.read().selectExpr("*", "'silver' AS outcome")
        quarantined_df = self.quarantine.read().withColumnRenamed("reason", "outcome")
        return accepted_df.unionByName(quarantined_df, allowMissingColumns=True)


class WatchDeduplicator:
    """Stores deduplicated plays. Rows are duplicates if they match on every column except the load date."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = DeduplicatedTable(
            spark, f"{root}/distinct_watches", time="watch_date"
        )

    def __call__(self, watches: DataFrame, batch_id: int) -> None:
        self.table.add(
            conform.select_data_columns(
                conform.to_layer_schema(watches, WATCH_HISTORY)
            ),
            batch_id,
        )
