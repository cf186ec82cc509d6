"""Helpers to start a streaming job on a landing zone and backfill it from historical data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from viewmere.schemas import LOGS
from viewmere.sources.batch_tables import BatchTable

Sink = Callable[[DataFrame, int], None]

STREAM_SCHEMAS = {
    name: ", ".join(
        f"{column} {dtype}"
        for column, dtype in {**source.columns, "load_date": "date"}.items()
    )
    for name, source in LOGS.items()
} | {
    "landing_files": "file_id bigint, source_name string, file_format string, received_at timestamp_ntz, body string"
}


class Inbox:
    """A directory that receives the Parquet deliveries for one log."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def stream(self, max_bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Read the deliveries as a stream. Any backlog is processed in micro-batches of bounded size."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def deliver(self, rows: DataFrame, name: str) -> None:
        """Write rows to a subdirectory, unless a delivery with this name already exists."""
        BatchTable(self.spark, self.path).append(rows, name)


def start(
    stream: DataFrame, sink: Sink, progress_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that writes to ``sink``, resuming from the checkpoint in ``progress_dir``.

    If ``every`` sets a trigger interval, such as ``"1 minute"``, the query runs until stopped. Otherwise it stops after
    processing all available data. The checkpoint is tied to the job's tables: a new ``progress_dir`` needs new tables.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", progress_dir)
        .trigger(**trigger)
        .start()
    )


def backfill(
    deliveries: Sequence[dict[Inbox, DataFrame]],
    stream: Callable[[], DataFrame],
    sink: Sink,
    progress_dir: str,
) -> None:
    """Replay history one delivery at a time. After each, the job resumes, processes the available data and stops.

    An interrupted backfill is safe to rerun.
    """
    for index, delivery in enumerate(deliveries):
        for landing_zone, rows in delivery.items():
            landing_zone.deliver(rows, f"history-{index}")
        start(stream(), sink, progress_dir).awaitTermination()
