"""Data lake storage: plain Parquet tables at ``<root>/<layer>/<table>/``, each with a status record."""

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewmere.filesystem import Folder
from viewmere.operators.reshape import create_literal_df
from viewmere.session import enable_skew_join_optimization
from viewmere.sources.files import write_table
from viewmere.sources.report_store import ReportStore
from viewmere.workspace import run_concurrently

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
WRITING = "writing"
COMPLETE = "complete"
FAILED = "failed"
SKIPPED = "skipped"


class UnfinishedTableError(RuntimeError):
    """Raised when a table is still being written or the last run did not complete it."""


@dataclass(frozen=True)
class TableStatus:
    """The status of a table's most recent write."""

    run_id: str | None
    state: str
    row_count: int | None = None
    schema: dict | None = None
    error: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names of a complete table."""
        return (
            [column["name"] for column in self.schema["fields"]] if self.schema else []
        )


@dataclass(frozen=True)
class Layer:
    """A layer's readable tables and an error message for each unreadable table."""

    tables: dict[str, DataFrame]
    unreadable: dict[str, str]


class Lake:
    """Reads and writes the tables of a data lake. A write is committed only once its status is marked complete."""

    def __init__(self, spark: SparkSession, root: str):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.folder = Folder(spark, root)
        self.reports = ReportStore(spark, self.folder / "quality_reports")

    def path(self, layer: str, table: str) -> str:
        """Return the table's directory path."""
        return self.folder / f"{layer}/{table}"

    def status(self, layer: str, table: str) -> TableStatus | None:
        """Return the table's status record, or None if it has none. A corrupt record counts as an unfinished write."""
        status_path = f"_status/{layer}/{table}.json"
        if not self.folder.has(status_path):
            return None
        try:
            return TableStatus(**json.loads(self.folder.read_text(status_path)))
        except (json.JSONDecodeError, Py4JJavaError):
            return TableStatus(None, WRITING)

    def _record(self, layer: str, table: str, status: TableStatus) -> None:
        self.folder.write_text(
            f"_status/{layer}/{table}.json", json.dumps(asdict(status))
        )

    def is_done(self, layer: str, table: str, run_id: str) -> bool:
        """Return whether the given run completed the current version of the table."""
        status = self.status(layer, table)
        return status is not None and (status.run_id, status.state) == (
            run_id,
            COMPLETE,
        )

    def write(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        run_id: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table and read it back, which also truncates its lineage."""
        self._record(layer, table, TableStatus(run_id, WRITING))
        stored_df = write_table(df, self.path(layer, table), "overwrite", partition_by)
        row_count = stored_df.count()
        self._record(
            layer,
            table,
            TableStatus(run_id, COMPLETE, row_count, stored_df.schema.jsonValue()),
        )
        log.info("Wrote %d rows to %s/%s", row_count, layer, table)
        return stored_df

    def record_failure(
        self, layer: str, table: str, run_id: str, error: Exception
    ) -> None:
        """Mark a table as failed so that stale data is not mistaken for this run's output."""
        self._record(
            layer,
            table,
            TableStatus(run_id, FAILED, error=f"{type(error).__name__}: {error}"),
        )

    def record_skip(
        self, layer: str, table: str, run_id: str, missing_inputs: Iterable[str]
    ) -> None:
        """Mark a table as skipped due to missing inputs. Any previous version stays in storage but is invalidated."""
        reason = f"no {', '.join(missing_inputs)}"
        log.info("Leaving out %s/%s: %s", layer, table, reason)
        self._record(layer, table, TableStatus(run_id, SKIPPED, error=reason))

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a complete table. A table with no status record is treated as externally written and read as is."""
        status = self.status(layer, table)
        if status is None:
            return self.spark.read.parquet(self.path(layer, table))
        if status.state != COMPLETE:
            raise UnfinishedTableError(
                f"{layer}/{table} is not complete: {status.error or status.state}"
            )
        return self.spark.read.schema(StructType.fromJson(status.schema)).parquet(
            self.path(layer, table)
        )

    def tables(self, layer: str) -> list[str]:
        """Return the table directory names in a layer, or an empty list if the layer does not exist."""
        return [
            folder.removeprefix(f"{layer}/")
            for folder in self.folder.glob(f"{layer}/[!_.]*")
        ]

    def load_layer(self, layer: str) -> Layer:
        """Load a layer's tables, keyed by name, skipping any that are incomplete or unreadable."""

        def try_read_table(table: str) -> DataFrame | str:
            try:
                df = self.read(layer, table)
                df.isEmpty()
                return df
            except (UnfinishedTableError, PySparkException, Py4JJavaError) as error:
                log.warning("Skipping %s/%s: %s", layer, table, error)
                return str(error).partition("\n")[0]

        results = run_concurrently(self.spark, self.tables(layer), try_read_table)
        unreadable = {
            table: reason
            for table, reason in results.items()
            if isinstance(reason, str)
        }
        return Layer(
            {table: df for table, df in results.items() if table not in unreadable},
            unreadable,
        )

    def manifest(self) -> DataFrame:
        """Return one row per table with a status record, including its run ID, state, row count and columns."""
        rows = []
        for status_path in self.folder.glob("_status/*/*.json"):
            _, layer, table = status_path.removesuffix(".json").split("/")
            status = self.status(layer, table)
            rows.append(
                (
                    layer,
                    table,
                    status.run_id,
                    status.state,
                    status.row_count,
                    status.columns,
                    status.error,
                )
            )
        return create_literal_df(
            self.spark,
            rows,
            "layer string, table_name string, run_id string, state string, row_count bigint, "
            "columns array<string>, error string",
        )
