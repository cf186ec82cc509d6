"""Bronze, silver and gold views over a directory of raw source tables, without persisting the layers."""

from collections.abc import Collection, Iterable
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from viewmere.config import DEFAULT_AS_OF
from viewmere.operators import conform, subscriptions
from viewmere.operators.cleaning import clean_dimension, clean_log, watch_detail
from viewmere.plans.lake.gold import GOLD_TABLES, KpiTable
from viewmere.schemas import DIMENSIONS, SOURCES
from viewmere.session import enable_skew_join_optimization
from viewmere.sources.files import read_table
from viewmere.workspace import run_concurrently, stage


class Dataset:
    """Access to the ``<data_dir>/<source>.parquet`` tables. Layers are lazy, so a job reads only what it uses."""

    def __init__(
        self, spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
    ):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.as_of = as_of
        self._read = cache(lambda name: read_table(spark, f"{data_dir}/{name}.parquet"))
        self._dimension = cache(
            lambda name: clean_dimension(self.bronze(name), SOURCES[name])
        )

    def raw(self, name: str) -> DataFrame:
        """Read a source table as exported, converting NaN to null."""
        return self._read(name)

    def raw_tables(self, names: Iterable[str] = SOURCES) -> dict[str, DataFrame]:
        """Return raw tables keyed by name, defaulting to all six sources."""
        return run_concurrently(self.spark, names, self.raw)

    def typed(self, name: str) -> DataFrame:
        """Conform a raw table to the layer schema. Dimensions without ``line_no`` are numbered in file order."""
        raw_df = self.raw(name)
        if name in DIMENSIONS and "line_no" not in raw_df.columns:
            raw_df = conform.add_lineage(raw_df, name, self.as_of)
        return conform.to_layer_schema(raw_df, SOURCES[name])

    def bronze(self, name: str) -> DataFrame:
        """Return a standardized, unfiltered table. Plays get ``completed`` later, in the join that validates titles."""
        typed_df = self.typed(name)
        if name == "watch_history":
            return typed_df
        needs_join_date = name == "users" and "join_date" not in typed_df.columns
        lookups = self.lookups(["users"] if needs_join_date else [])
        return conform.enrich(typed_df, SOURCES[name], lookups, self.as_of)

    def lookups(self, sources: Collection[str] = SOURCES) -> conform.Lookups:
        """Build the lookup tables used to derive missing columns for new rows of ``sources``."""
        return conform.Lookups(
            first_watches=(
                conform.first_watches(self.typed("watch_history"))
                if "users" in sources
                else None
            ),
            runtimes=(
                conform.get_title_runtimes(self.typed("movies"))
                if "watch_history" in sources
                else None
            ),
        )

    @property
    def users(self) -> DataFrame:
        """The silver users table."""
        return self._dimension("users")

    @property
    def movies(self) -> DataFrame:
        """The silver movies table."""
        return self._dimension("movies")

    def staged_dimensions(self) -> dict[str, DataFrame]:
        """Stage the silver user and movie columns needed to clean logs, so multi-batch jobs compute them once."""
        columns = {"users": ["user_id"], "movies": ["movie_id", "genre", "duration"]}
        return run_concurrently(
            self.spark,
            columns,
            lambda name: stage(self._dimension(name).select(*columns[name])),
        )

    def silver(self, name: str, joined_later: str | None = None) -> DataFrame:
        """Return a cleaned table.

        If a job aggregates a log by user or title and then joins that dimension, pass the dimension as
        ``joined_later``. That join drops unmatched keys, which avoids shuffling the whole log to validate them.
        """
        if name in DIMENSIONS:
            return self._dimension(name)
        parents = set(SOURCES[name].foreign_keys.values()) - {joined_later}
        if name == "watch_history":
            parents.add("movies")
        tables = self._log_and_dimensions(name, parents)
        return clean_log(tables.pop(name), SOURCES[name], tables)

    def _log_and_dimensions(
        self, log: str, dimensions: Iterable[str]
    ) -> dict[str, DataFrame]:
        """Load a bronze log and silver dimensions, listing their files concurrently."""
        loaders = {log: self.bronze} | dict.fromkeys(dimensions, self._dimension)
        return run_concurrently(self.spark, loaders, lambda name: loaders[name](name))

    def watches(self, joined_later: str | None = None) -> DataFrame:
        """Return the silver watch history."""
        return self.silver("watch_history", joined_later)

    def watch_detail(self) -> DataFrame:
        """Return the silver watch history enriched with user and title attributes."""
        return watch_detail(
            *self._log_and_dimensions("watch_history", ["users", "movies"]).values()
        )

    def subscription_periods(self) -> DataFrame:
        """Derive each user's subscription plan periods from the full billing event history."""
        states = subscriptions.derive_plan_states(
            self.raw("subscription_events"), self.raw("users"), self.as_of
        )
        return stage(
            subscriptions.extract_plan_periods(subscriptions.build_timeline(states))
        )

    def kpi_inputs(self) -> dict[str, DataFrame]:
        """Return the silver inputs for all KPI tables. Shared inputs are cleaned once and staged."""
        columns = {
            "users": ["user_id", "country", "age", "subscription_type", "join_date"],
            "movies": ["movie_id", "title", "genre", "release_year", "duration"],
        }
        silver = run_concurrently(
            self.spark,
            columns,
            lambda name: stage(self._dimension(name).select(*columns[name])),
        )
        logs = {log for table in GOLD_TABLES.values() for log in table.logs}
        silver |= run_concurrently(
            self.spark,
            logs,
            lambda name: clean_log(self.bronze(name), SOURCES[name], silver),
        )
        plays = silver["watch_history"].select(
            "user_id", "movie_id", "watch_date", "watch_duration", "completed"
        )
        return silver | {"watch_history": stage(plays)}

    def gold(self, table: KpiTable) -> DataFrame:
        """Build a KPI table from the raw tables without persisting intermediate layers."""
        return table.build(
            {name: self.silver(name, table.dimension) for name in table.reads},
            self.as_of,
        )
