"""Orchestrate a lake run: load raw tables into bronze, write quality reports, and build silver and gold."""

import logging
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr, shiftright

from viewmere.config import THRESHOLDS, QualityThresholds
from viewmere.functions.sql import literal, named_exprs
from viewmere.operators.cleaning import clean_dimension, clean_log
from viewmere.operators.reshape import create_literal_df, union_with_labels, union_all
from viewmere.operators.validation import count_constraint_violations
from viewmere.plans.lake.bronze import Exports
from viewmere.plans.lake.gold import GOLD_TABLES, gold_summary
from viewmere.schemas import DIMENSIONS, LOGS, SOURCES, Source
from viewmere.session import unsorted_joins
from viewmere.sources.batch_tables import month_partition_sql
from viewmere.sources.files import read_csv, write_json
from viewmere.sources.lake import COMPLETE, Lake
from viewmere.workspace import (
    ScratchDirectory,
    run_concurrently,
    generate_unique_path,
    generate_run_id,
)

log = logging.getLogger(__name__)

STEPS = ("bronze", "silver_dimensions", "silver_logs", "gold")
STANDARD_TABLES = (
    *product(("bronze", "silver"), SOURCES),
    *product(("gold",), GOLD_TABLES),
)
_INVENTORY_SCHEMA = (
    "layer string, table_name string, produced boolean, row_count bigint, distinct_ids bigint, event_total bigint, "
    "score_sum double"
)

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class RunOptions:
    """Profiling and storage options for a run.

    Attributes:
        report_stages: Stages at which each source is profiled: ``raw`` before conforming, ``bronze`` after.
        thresholds: Thresholds used by the quality reports.
        monthly_folders: Whether to partition logs by ``event_month``. This adds a shuffle but enables partition
            pruning when reading a date range.
        declared: User-defined sources. These override built-in sources of the same name.
    """

    report_stages: tuple[str, ...] = ("raw", "bronze")
    thresholds: QualityThresholds = THRESHOLDS
    monthly_folders: bool = False
    declared: Mapping[str, Source] = field(default_factory=dict)

    @classmethod
    def from_settings(
        cls, settings: Mapping[str, Mapping], **options: object
    ) -> "RunOptions":
        """Build options from a mapping, such as parsed JSON: ``thresholds``, and ``sources`` for ``Source.declare``."""
        declared = {
            name: Source.declare(name, **schema)
            for name, schema in settings.get("sources", {}).items()
        }
        return cls(
            thresholds=QualityThresholds(**settings.get("thresholds", {})),
            declared=declared,
            **options,
        )

    def schema(self, name: str) -> Source:
        """Return a source's declared or built-in schema, falling back to one with no constraints."""
        return self.declared.get(name) or SOURCES.get(name) or Source(name)


DEFAULT_OPTIONS = RunOptions()


@dataclass(frozen=True)
class LakeRun:
    """A resumable pipeline run that writes tables under one run id.

    Tables that the run has completed are never rebuilt, so a run interrupted at any point can be resumed by
    restarting it with the same id and sources.
    """

    lake: Lake
    as_of: datetime
    run_id: str
    options: RunOptions = DEFAULT_OPTIONS

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        root: str | None,
        as_of: datetime,
        run_id: str | None = None,
        options: RunOptions = DEFAULT_OPTIONS,
    ) -> "LakeRun":
        """Start a new run, or resume ``run_id`` if given. Without ``root``, the lake uses a new shared directory."""
        return cls(
            Lake(spark, root or generate_unique_path(spark, "lake")),
            as_of,
            run_id or generate_run_id(as_of),
            options,
        )

    def produce(
        self, layer: str, table: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Build and write a table, unless this run has already completed it. Returns the stored table."""
        if self.lake.is_done(layer, table, self.run_id):
            return self.lake.read(layer, table)
        if self.options.monthly_folders and table in LOGS:
            with_month = build().withColumn(
                "event_month", expr(month_partition_sql(LOGS[table].times[0]))
            )
            return self.lake.write(
                layer,
                table,
                with_month.hint("rebalance", "event_month"),
                self.run_id,
                ["event_month"],
            )
        return self.lake.write(layer, table, build(), self.run_id)

    def _owes_report(self, name: str, stage: str) -> bool:
        return stage in self.options.report_stages and not self.lake.reports.has(
            name, self.run_id, stage
        )

    def report(self, df: DataFrame, name: str, stage: str) -> None:
        """Write a source's quality report if one is pending for this stage. Quality issues never fail the run."""
        if self._owes_report(name, stage):
            schema = self.options.schema(name)
            thresholds = self.options.thresholds
            self.lake.reports.save(
                df, schema, self.as_of, self.run_id, stage, thresholds
            )

    def build_bronze(self, raw: Mapping[str, DataFrame]) -> Tables:
        """Assign row ids to each source, cast and enrich it, and write a quality report on its raw data.

        Required columns are validated for all sources first, so an invalid export overwrites nothing. Text files are
        parsed once into a staged copy, which is deleted as soon as loading and profiling finish.
        """
        spark = self.lake.spark
        pending_reports = [name for name in raw if self._owes_report(name, "raw")]
        pending_loads = [
            name for name in raw if not self.lake.is_done("bronze", name, self.run_id)
        ]

        def run_step(step: tuple[str, str]) -> DataFrame | None:
            name, stage = step
            if stage == "raw":
                return self.report(exports.numbered(name), name, stage)
            return self.produce(stage, name, lambda: exports.conformed(name))

        scratch = ScratchDirectory(spark)
        try:
            exports = Exports(
                raw,
                {name: self.options.schema(name) for name in raw},
                self.as_of,
                scratch,
            )
            run_concurrently(
                spark, {*pending_reports, *pending_loads}, exports.numbered
            )
            results = run_concurrently(
                spark,
                [*product(raw, ["bronze"]), *product(pending_reports, ["raw"])],
                run_step,
            )
        finally:
            scratch.release()
        return {name: results[name, "bronze"] for name in raw}

    def profile_bronze(self, bronze: Mapping[str, DataFrame]) -> None:
        """Write a quality report for each bronze table, and count violations of any declared constraints."""
        run_concurrently(
            self.lake.spark,
            bronze,
            lambda name: self.report(bronze[name], name, "bronze"),
        )
        schemas = map(self.options.schema, bronze)
        if constrained_sources := [
            source
            for source in schemas
            if source.bounds or source.allowed or source.references
        ]:
            violations = union_with_labels(
                {
                    source.name: count_constraint_violations(source, bronze)
                    for source in constrained_sources
                }
            )
            self.lake.reports.save_violations(violations, self.run_id)

    def build_silver_dimensions(self, bronze: Mapping[str, DataFrame]) -> Tables:
        """Build the silver dimensions, deduplicated to the first row per user or title."""

        def build_dimension(name: str) -> DataFrame:
            return self.produce(
                "silver",
                name,
                lambda: clean_dimension(bronze[name], self.options.schema(name)),
            )

        return run_concurrently(
            self.lake.spark,
            [name for name in DIMENSIONS if name in bronze],
            build_dimension,
        )

    def build_silver_logs(
        self, bronze: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]
    ) -> Tables:
        """Build the silver logs, keeping rows whose foreign keys exist in the silver ``dimensions``.

        If any of a log's parent tables is missing, all of its referential integrity checks are skipped.
        """

        def build_log(name: str) -> DataFrame:
            schema = self.options.schema(name)
            parents = (
                dimensions
                if dimensions.keys() >= set(schema.foreign_keys.values())
                else {}
            )
            return self.produce(
                "silver", name, lambda: clean_log(bronze[name], schema, parents)
            )

        return run_concurrently(
            self.lake.spark, [name for name in LOGS if name in bronze], build_log
        )

    def build_silver(self, bronze: Mapping[str, DataFrame]) -> Tables:
        """Build the silver dimensions and logs from the bronze tables."""
        dimensions = self.build_silver_dimensions(bronze)
        return dimensions | self.build_silver_logs(bronze, dimensions)

    def build_gold(self, silver: Mapping[str, DataFrame]) -> DataFrame:
        """Write the KPI tables and their summary, and return the stored summary.

        Tables missing a required input are recorded as skipped, and all others are attempted. Failures are recorded,
        excluded from the summary and raised as an ``ExceptionGroup`` at the end.
        """
        missing_inputs = {
            name: sorted(table.needs - silver.keys())
            for name, table in GOLD_TABLES.items()
        }
        for name in filter(missing_inputs.get, missing_inputs):
            self.lake.record_skip("gold", name, self.run_id, missing_inputs[name])

        def try_build(name: str) -> DataFrame | Exception:
            try:
                return self.produce(
                    "gold", name, lambda: GOLD_TABLES[name].build(silver, self.as_of)
                )
            except Exception as error:
                log.exception("Could not produce %s", name)
                self.lake.record_failure("gold", name, self.run_id, error)
                return error

        outcomes = run_concurrently(
            self.lake.spark,
            [name for name in GOLD_TABLES if not missing_inputs[name]],
            try_build,
        )
        failures = {
            name: outcome
            for name, outcome in outcomes.items()
            if isinstance(outcome, Exception)
        }
        gold = {
            name: outcome for name, outcome in outcomes.items() if name not in failures
        }
        summary = gold_summary(self.lake.spark, gold, self.as_of)
        write_json(summary, self.summary_path, "overwrite")
        if failures:
            raise ExceptionGroup(
                f"KPI tables not produced: {', '.join(failures)}",
                list(failures.values()),
            )
        return self.lake.spark.read.json(self.summary_path, summary.schema)

    @property
    def summary_path(self) -> str:
        """Path to this run's gold summary JSON."""
        return self.lake.folder / f"gold_summaries/run_id={self.run_id}"

    def _refine(self, bronze: Mapping[str, DataFrame], until: str) -> None:
        steps = STEPS[: STEPS.index(until) + 1]
        silver = {}
        if "silver_dimensions" in steps:
            silver |= self.build_silver_dimensions(bronze)
        if "silver_logs" in steps:
            silver |= self.build_silver_logs(bronze, silver)
        if "gold" in steps:
            self.build_gold(silver)

    def build(self, raw: Mapping[str, DataFrame], until: str = STEPS[-1]) -> None:
        """Run the :data:`STEPS` in order through ``until``. Bronze profiling runs concurrently with the later steps."""
        if until not in STEPS:
            raise ValueError(f"Unknown step {until!r}; choose from {', '.join(STEPS)}")
        spark = self.lake.spark
        with unsorted_joins(spark):
            bronze = self.build_bronze(raw)
            for layer, name in STANDARD_TABLES:
                if name in SOURCES and name not in raw:
                    self.lake.record_skip(layer, name, self.run_id, ["export"])
            run_concurrently(
                spark,
                [partial(self._refine, until=until), self.profile_bronze],
                lambda task: task(bronze),
            )


def run_lake(
    spark: SparkSession,
    sources: Mapping[str, str],
    root: str,
    as_of: datetime,
    run_id: str | None = None,
    until: str = STEPS[-1],
    multiline: bool = True,
    options: RunOptions = DEFAULT_OPTIONS,
) -> LakeRun:
    """Build the lake in ``root`` from a mapping of source names to CSV files or directories.

    Any of the six sources may be missing; its downstream tables are then recorded as skipped. Custom sources are only
    loaded into bronze and profiled, using the schemas in ``options``. Pass the ``run_id`` of an interrupted run to
    resume it. See ``read_csv`` for ``multiline``.
    """
    if invalid_names := [
        name
        for name in sources
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name, re.ASCII)
    ]:
        raise ValueError(
            f"A source's name becomes a folder's, which these cannot: {', '.join(invalid_names)}"
        )
    run = LakeRun.start(spark, root, as_of, run_id, options)
    log.info("Lake run %s writes to %s", run.run_id, root)
    run.build(
        run_concurrently(
            spark, sources, lambda name: read_csv(spark, sources[name], multiline)
        ),
        until,
    )
    return run


def _count_distinct_bronze_ids(df: DataFrame) -> Column:
    """Count distinct ``bronze_id`` values. The ids are dense, so they are shuffled as 64-bit bitmaps."""
    bitmaps = df.groupBy(shiftright("bronze_id", 6)).agg(
        *named_exprs(seen="bit_or(shiftleft(1L, int(bronze_id & 63)))")
    )
    return bitmaps.selectExpr("coalesce(sum(bit_count(seen)), 0)").scalar()


def build_inventory(lake: Lake) -> DataFrame:
    """Return each standard table's ``produced`` flag, row and distinct id counts, and gold event and score totals."""

    def compute_table_stats(layer: str, name: str) -> DataFrame:
        if not (status := lake.status(layer, name)) or status.state != COMPLETE:
            return create_literal_df(
                lake.spark,
                [(layer, name, False, None, None, None, None)],
                _INVENTORY_SCHEMA,
            )
        df = lake.read(layer, name)
        if table := GOLD_TABLES.get(name):
            distinct_id_count = count_distinct(table.key)
            events_sql = f"coalesce(sum({table.event_count}), 0)"
            score_sql = f"coalesce(sum({table.score}), 0)"
        else:
            distinct_id_count = _count_distinct_bronze_ids(df)
            events_sql = "NULL"
            score_sql = "NULL"
        return df.select(
            *named_exprs(
                layer=literal(layer),
                table_name=literal(name),
                produced="true",
                row_count="count(*)",
            ),
            distinct_id_count.alias("distinct_ids"),
            *named_exprs(
                event_total=f"CAST({events_sql} AS BIGINT)",
                score_sum=f"CAST({score_sql} AS DOUBLE)",
            ),
        )

    return union_all(
        compute_table_stats(layer, name) for layer, name in STANDARD_TABLES
    )
