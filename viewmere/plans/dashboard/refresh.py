"""Refresh the dashboard's chart tables from a persisted lake."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from viewmere.config import DEFAULT_AS_OF
from viewmere.operators import charts, profiling, reports
from viewmere.operators.cleaning import watch_detail
from viewmere.operators.reshape import create_literal_df, union_with_labels
from viewmere.plans.lake.gold import CONTENT, ENGAGEMENT, RETENTION
from viewmere.sources.lake import LAYERS, Lake
from viewmere.workspace import run_concurrently, generate_run_id


@dataclass(frozen=True)
class Panel:
    """A chart table definition: its builder function and the input tables, all from one layer, passed to it.

    ``undeclared`` lists required columns that the lake's schema does not guarantee.
    """

    build: Callable[..., DataFrame]
    layer: str
    tables: tuple[str, ...]
    undeclared: tuple[str, ...] = ()

    def lacking(self, available: Mapping[str, DataFrame]) -> list[str]:
        """Return the required tables and columns that are missing from ``available``."""
        columns = {
            name
            for table in self.tables
            if table in available
            for name in available[table].columns
        }
        return sorted(set(self.tables) - set(available)) + sorted(
            set(self.undeclared) - columns
        )


PANELS = {
    "age_histogram": Panel(charts.age_histogram, "bronze", ("users",)),
    "user_demographics": Panel(charts.user_demographics, "bronze", ("users",)),
    "action_mix": Panel(
        charts.action_mix, "bronze", ("watch_history",), undeclared=("action",)
    ),
    "watch_patterns": Panel(
        lambda *silver: charts.watch_patterns(watch_detail(*silver)),
        "silver",
        ("watch_history", "users", "movies"),
    ),
    "score_histograms": Panel(
        charts.score_histograms, "gold", (ENGAGEMENT.name, RETENTION.name)
    ),
    "engagement_by_plan": Panel(
        charts.engagement_box_stats, "gold", (ENGAGEMENT.name,)
    ),
    "retention_by_plan": Panel(
        charts.retention_by_subscription, "gold", (RETENTION.name,)
    ),
    "top_content": Panel(charts.top_content, "gold", (CONTENT.name,)),
    "rating_vs_completion": Panel(charts.rating_vs_completion, "gold", (CONTENT.name,)),
    "headline_metrics": Panel(
        charts.headline_metrics, "gold", (ENGAGEMENT.name, CONTENT.name, RETENTION.name)
    ),
}


def refresh_dashboard(
    lake: Lake, as_of: datetime = DEFAULT_AS_OF
) -> dict[str, DataFrame]:
    """Write each chart's table to ``<lake>/dashboard/`` and return the tables keyed by name.

    A chart with missing or unreadable input is recorded as skipped, so its stale table is not treated as
    current. ``unreadable_tables`` lists the inputs that could not be read.
    """
    spark, run_id = lake.spark, generate_run_id(as_of)
    layers = run_concurrently(spark, LAYERS, lake.load_layer)
    read_errors = [
        (name, *error)
        for name, layer in layers.items()
        for error in layer.unreadable.items()
    ]
    builders: dict[str, Callable[[], DataFrame]] = {
        "unreadable_tables": lambda: create_literal_df(
            spark, read_errors, "layer string, table_name string, reason string"
        ),
        "quality_metrics": lambda: reports.compare_latest_reports(lake.reports.read()),
    }
    if layers_to_profile := {
        name: layers[name].tables
        for name in ("bronze", "silver")
        if layers[name].tables
    }:
        builders["layer_quality"] = lambda: union_with_labels(
            {
                name: profiling.layer_quality(tables)
                for name, tables in layers_to_profile.items()
            },
            "layer",
        )
    else:
        lake.record_skip(
            "dashboard", "layer_quality", run_id, ["bronze or silver table"]
        )
    for name, panel in PANELS.items():
        available = layers[panel.layer].tables
        if missing_inputs := panel.lacking(available):
            lake.record_skip("dashboard", name, run_id, missing_inputs)
        else:
            builders[name] = partial(
                panel.build, *(available[table] for table in panel.tables)
            )

    def refresh_table(name: str) -> DataFrame:
        return lake.write("dashboard", name, builders[name](), run_id)

    return run_concurrently(spark, builders, refresh_table)
