"""The full exports of one run on their way to bronze."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from viewmere.operators import conform
from viewmere.schemas import Source
from viewmere.sources.lake import LAYERS
from viewmere.workspace import ScratchDirectory


class Exports:
    """Raw tables by source name, as text or typed. Creating this fails if any lacks a required column."""

    def __init__(
        self,
        raw: Mapping[str, DataFrame],
        schemas: Mapping[str, Source],
        as_of: datetime,
        scratch: ScratchDirectory,
    ):
        self.schemas = schemas
        self.as_of = as_of
        self.scratch = scratch
        self._numbered: dict[str, DataFrame] = {}
        self._tables = {
            name: conform.require_columns(
                conform.apply_aliases(df, schemas[name]), schemas[name].required, name
            )
            for name, df in raw.items()
        }

    def numbered(self, name: str) -> DataFrame:
        """A source's rows as they came, under layer names and with their lineage. Text files are parsed once.

        Files in a layer of a lake are always staged, because the run may replace them.
        """
        if name not in self._numbered:
            rows = self._tables[name].drop("bronze_id")
            files_stay = not any(
                f"/{layer}/" in path for path in rows.inputFiles() for layer in LAYERS
            )
            self._numbered[name] = conform.add_lineage(
                rows, name, self.as_of, self.scratch, files_stay
            )
        return self._numbered[name]

    def conformed(self, name: str) -> DataFrame:
        """A source's bronze rows."""
        return conform.enrich(
            self._typed(name), self.schemas[name], self._lookups(name), self.as_of
        )

    def _typed(self, name: str) -> DataFrame:
        return conform.to_layer_schema(
            self.numbered(name), self.schemas[name], fractional_seconds=True
        )

    def _lookups(self, name: str) -> conform.Lookups:
        """Lookups are staged, so that a small one is known to be small and the source is not shuffled for it."""
        if (
            name == "users"
            and "watch_history" in self._tables
            and "join_date" not in self._tables[name].columns
        ):
            first_watches = conform.first_watches(self._typed("watch_history"))
            return conform.Lookups(first_watches=self.scratch.stage(first_watches))
        if name == "watch_history" and "movies" in self._tables:
            return conform.Lookups(
                runtimes=self.scratch.stage(
                    conform.get_title_runtimes(self._typed("movies"))
                )
            )
        return conform.Lookups()
