"""Parquet tables with exactly-once writes, tracked by batch id.

Each batch is written to its own folder and then committed with a marker file. Readers see only committed folders,
so an interrupted write is never visible, and a batch id that is already committed is skipped. A batch never
rewrites or deletes another batch's files. Each table supports one writer at a time.

The cost of applying a batch does not depend on the number of earlier batches: small pointer files map a batch id, a
month and the table head to the relevant commits. Only reading the full history lists every commit.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewmere.filesystem import Folder
from viewmere.functions.fingerprints import FINGERPRINT_COLUMNS, row_fingerprint
from viewmere.functions.sql import literal, named_exprs, quoted
from viewmere.sources.files import write_table
from viewmere.workspace import materialize

BatchId = int | str

_SCHEMA_FILE = "_schema.json"
_HEAD_FILE = "_head.json"
_COMPACTION = "compaction."


def month_partition_sql(time: str) -> str:
    """Return the SQL expression for a row's month partition value."""
    return f"coalesce(date_format(to_date({time}), 'yyyy-MM'), 'undated')"


def collect_distinct_periods(df: DataFrame, period_expr: str) -> list:
    """Collect the distinct days or months in ``df`` for partition pruning. The date range bounds the result size."""
    return [row[0] for row in df.selectExpr(period_expr).distinct().collect()]


def _get_commit_marker(folder: str) -> str:
    """Return the path of the marker file whose existence commits the folder ``commit=<number>-<batch id>``."""
    return f"_commits/{folder.partition('-')[0]}/{folder}"


def _parse_batch_id(folder: str) -> str:
    return folder.partition("-")[2]


class _Head(NamedTuple):
    """The commit count and, for compacting tables, the size in bytes of each folder from the last compaction on."""

    commits: int
    live: Mapping[str, int]


class BatchTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def _pointer(self, name: str) -> object:
        """Read a pointer file, or return None if missing or partially written. Commit markers are authoritative."""
        if not self.folder.has(name):
            return None
        try:
            return json.loads(self.folder.read_text(name))
        except json.JSONDecodeError:
            return None

    def _names(self, pattern: str) -> list[str]:
        return [path.rpartition("/")[2] for path in self.folder.glob(pattern)]

    def _after(self, head: _Head, folder: str) -> _Head:
        return _Head(head.commits + 1, {})

    def _head(self) -> _Head:
        """Load the stored head and roll it forward over any commits whose writer failed before updating it."""
        try:
            head = _Head(*self._pointer(_HEAD_FILE) or (0, {}))
        except Py4JJavaError:
            head = _Head(0, {})
        while committed_folders := self._names(
            f"_commits/commit={head.commits:09d}/commit=*"
        ):
            head = self._after(head, *committed_folders)
        return head

    def _folder_of(self, batch_id: BatchId) -> str | None:
        if not re.fullmatch(r"[\w.-]+", str(batch_id), re.ASCII):
            raise ValueError(
                f"A batch id may hold letters, digits, '_', '.' and '-' only, not {batch_id!r}"
            )
        folder = self._pointer(f"_batches/batch={batch_id}")
        return (
            folder if folder and self.folder.has(_get_commit_marker(folder)) else None
        )

    def is_started(self) -> bool:
        """Return whether any batch has been committed."""
        return self._head().commits > 0

    def batches(self) -> list[str]:
        """Return the ids of all committed batches in commit order, excluding compactions."""
        batch_ids = map(_parse_batch_id, self._names("_commits/*/commit=*"))
        return [
            batch_id for batch_id in batch_ids if not batch_id.startswith(_COMPACTION)
        ]

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the given batch has been committed."""
        return self._folder_of(batch_id) is not None

    def _write(self, df: DataFrame, folder: str) -> StructType:
        return write_table(df, self.folder / folder, "overwrite").schema

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append a batch, unless it is already committed."""
        if self.has(batch_id):
            return
        head = self._head()
        folder = f"commit={head.commits:09d}-{batch_id}"
        schema = self._write(df, folder)
        if not head.commits:
            self.folder.write_text(_SCHEMA_FILE, schema.json())
        self.folder.write_text(f"_batches/batch={batch_id}", json.dumps(folder))
        self.folder.write_text(_get_commit_marker(folder), "")
        self.folder.write_text(_HEAD_FILE, json.dumps(self._after(head, folder)))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, adding a ``commit`` column that sorts in commit order."""
        if not folders and not self.is_started():
            raise FileNotFoundError(
                f"No batch has been committed to {self.folder.path}"
            )
        schema = StructType.fromJson(
            json.loads(self.folder.read_text(_SCHEMA_FILE))
        ).add("commit", "string")
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*(self.folder / name for name in folders)).selectExpr(
            *map(quoted, schema.names)
        )

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._scan(self._names("_commits/*/commit=*")).drop("commit")

    def read_batch(self, batch_id: BatchId) -> DataFrame:
        """Read the rows written by one batch."""
        if not (folder := self._folder_of(batch_id)):
            raise KeyError(
                f"Batch {batch_id} has not been committed to {self.folder.path}"
            )
        return self._scan([folder]).drop("commit")


class MonthlyTable(BatchTable):
    """An append-only table partitioned by ``month``, derived from the column named by ``time``."""

    def __init__(self, spark: SparkSession, path: str, time: str):
        super().__init__(spark, path)
        self.month = month_partition_sql(time)

    def _write(self, df: DataFrame, folder: str) -> StructType:
        partitioned_df = df.select("*", *named_exprs(month=self.month)).hint(
            "rebalance", "month"
        )
        schema = write_table(
            partitioned_df, self.folder / folder, "overwrite", ["month"]
        ).schema
        for partition in self._names(f"{folder}/month=*"):
            self.folder.write_text(f"_months/{partition}/{folder}", "")
        return schema

    def read_months(
        self, months: Sequence[str], exclude_batch: BatchId | None = None
    ) -> DataFrame:
        """Read the given month partitions, optionally excluding one batch. Other partitions are never listed."""
        folders = [
            f"{folder}/month={month}"
            for month in months
            for folder in self._names(f"_months/month={month}/commit=*")
            if (exclude_batch is None or _parse_batch_id(folder) != str(exclude_batch))
            and self.folder.has(_get_commit_marker(folder))
        ]
        return self._scan(folders).drop("commit")


class DeduplicatedTable(MonthlyTable):
    """A monthly table that deduplicates rows across batches, however late a duplicate arrives.

    No separate state is needed: each batch is anti-joined against the stored fingerprints of the months it covers.
    """

    def add(
        self, df: DataFrame, batch_id: BatchId, keep: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Append the ``keep`` columns of new rows and return the stored batch. ``keep`` must include the time column."""
        if not self.has(batch_id):
            new_df = df.select(*keep, *row_fingerprint(df.schema)).distinct()
            if self.is_started():
                existing_df = self.read_months(collect_distinct_periods(df, self.month))
                new_df = new_df.join(
                    existing_df, list(FINGERPRINT_COLUMNS), "left_anti"
                )
            self.append(new_df, batch_id)
        return self.read_batch(batch_id)


class KeyedTable(BatchTable):
    """A merge-on-read table with one current row per non-null key.

    A batch writes only inserted or updated rows, and the latest row for a key is its current one. Once at least
    ``compact_after`` delta batches have accumulated and total at least a quarter of the base size, the current rows
    are compacted into a new base, from which reads start. This bounds write amplification by a constant factor.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.compact_after = compact_after

    def _after(self, head: _Head, folder: str) -> _Head:
        live_sizes = (
            {} if _parse_batch_id(folder).startswith(_COMPACTION) else head.live
        )
        return _Head(head.commits + 1, {**live_sizes, folder: self.folder.size(folder)})

    def _current_value(self, name: str) -> str:
        return f"max_by({quoted(name)}, commit)"

    def _current(self, versions_df: DataFrame) -> DataFrame:
        columns = versions_df.drop("commit").columns
        agg_exprs = {
            name: self._current_value(name) for name in columns if name not in self.keys
        }
        return (
            versions_df.groupBy(*self.keys)
            .agg(*named_exprs(**agg_exprs))
            .selectExpr(*map(quoted, columns))
        )

    def read(self) -> DataFrame:
        """Read the current row for every key."""
        live_folders = list(self._head().live)
        return (
            self._current(self._scan(live_folders))
            if len(live_folders) > 1
            else self._scan(live_folders).drop("commit")
        )

    def current_rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching the keys in ``keys_df``. Only the first key column is required.

        Files are sorted by key, so a key range filter lets Parquet skip pages outside the range. The bounds
        are collected first because Spark pushes only constants down to the scan.
        """
        key = quoted(self.keys[0])
        min_key, max_key = map(
            literal, keys_df.selectExpr(f"min({key})", f"max({key})").first()
        )
        in_range_df = self._scan(list(self._head().live)).filter(
            f"{key} >= {min_key} AND {key} <= {max_key}"
        )
        return self._current(
            in_range_df.join(
                keys_df,
                [name for name in self.keys if name in keys_df.columns],
                "left_semi",
            )
        )

    def upsert(
        self,
        df: DataFrame,
        batch_id: BatchId,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key, unless the batch is already committed.

        By default, incoming rows replace existing ones. If given, ``merge`` receives the union of the incoming
        rows and the existing rows with the same keys, and must reduce it to one row per key.
        """
        if self.has(batch_id):
            return
        if merge is not None and self.is_started():
            df = materialize(df)
            df = merge(df.unionByName(self.current_rows_of(df)))
        self.append(df.sortWithinPartitions(*self.keys), batch_id)
        base_size, *delta_sizes = self._head().live.values()
        if len(delta_sizes) >= self.compact_after and 4 * sum(delta_sizes) >= base_size:
            self.compact()

    def compact(self) -> None:
        """Rewrite the current rows as a single commit. Later reads of current rows skip earlier commit folders."""
        self.append(
            self.read().orderBy(*self.keys), f"{_COMPACTION}{self._head().commits}"
        )


class TotalsTable(KeyedTable):
    """A keyed table of running totals, where each upsert adds to the existing values.

    A batch writes only its own partial totals without reading existing rows. They are summed on read or compaction.
    ``agg_exprs`` gives the aggregate expression for any column that should not be summed, such as a maximum.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
        **agg_exprs: str,
    ):
        super().__init__(spark, path, keys, compact_after)
        self.combined = agg_exprs

    def _current_value(self, name: str) -> str:
        return self.combined.get(name, f"sum({quoted(name)})")
