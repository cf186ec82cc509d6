"""Jobs that build one table, one layer or the whole lake from a directory of source tables."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from viewmere.config import DEFAULT_AS_OF
from viewmere.functions.sql import literal
from viewmere.operators import audits, cleaning, kpis
from viewmere.operators.reports import explode_report_columns
from viewmere.operators.reshape import union_with_labels
from viewmere.plans.dataset import Dataset
from viewmere.plans.lake import gold
from viewmere.plans.lake.run import LakeRun, RunOptions, build_inventory, run_lake
from viewmere.schemas import LOGS, SOURCES
from viewmere.sources.files import write_csv
from viewmere.workspace import run_concurrently, materialize, generate_unique_path

PLAY_COLUMNS = ("session_id", "user_id", "movie_id", "watch_date", "watch_duration")
PARTIAL_DELIVERIES = {
    "viewing_only": ("users", "movies", "watch_history"),
    "no_accounts": ("movies", *LOGS),
}

# Retail tables declared as lake sources, in the format that ``viewmere lake --settings`` reads from JSON.
SHOP_SETTINGS = {
    "thresholds": {"missing_percentage": 1, "outlier_deviations": 1.5},
    "sources": {
        "customer": {
            "required": ["c_custkey"],
            "defaults": {"c_tier": "standard"},
            "numbers": ["c_acctbal"],
            "bounds": {"c_acctbal": [0, None]},
        },
        "orders": {
            "required": ["o_orderkey"],
            "numbers": ["o_totalprice"],
            "times": ["o_orderdate"],
            "bounds": {"o_orderdate": ["1996-01-01", None]},
            "allowed": {"o_orderstatus": ["O", "F"]},
            "references": {"o_custkey": "customer.c_custkey"},
        },
        "events": {},
    },
}


def _export_csv(dataset: Dataset, names: Iterable[str]) -> dict[str, str]:
    """Export the named tables to CSV unchanged, and return their output paths by name."""
    export_dir = generate_unique_path(dataset.spark, "exports")
    csv_paths = {name: f"{export_dir}/{name}" for name in names}
    run_concurrently(
        dataset.spark,
        csv_paths,
        lambda name: write_csv(dataset.raw(name), csv_paths[name]),
    )
    return csv_paths


def lake_full_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export the sources to CSV, build the whole lake from them, and return each table's row count and score sum."""
    run = run_lake(
        spark,
        _export_csv(Dataset(spark, data_dir), SOURCES),
        out_dir or generate_unique_path(spark, "lake"),
        as_of,
    )
    return build_inventory(run.lake).select(
        "layer", "table_name", "row_count", "score_sum"
    )


def lake_run_absent_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    deliveries: Mapping[str, Sequence[str]] = PARTIAL_DELIVERIES,
) -> DataFrame:
    """Build the same lake once per subset of sources in ``deliveries``, and report which tables each run produced."""
    csv_paths = _export_csv(Dataset(spark, data_dir), SOURCES)
    root = out_dir or generate_unique_path(spark, "lake")
    inventories = {}
    for run_name, source_names in deliveries.items():
        run = run_lake(
            spark, {name: csv_paths[name] for name in source_names}, root, as_of
        )
        inventories[run_name] = materialize(
            build_inventory(run.lake).drop("distinct_ids", "event_total")
        )
    return union_with_labels(inventories, "run_name")


def lake_declared_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    settings: Mapping[str, Mapping] = SHOP_SETTINGS,
) -> DataFrame:
    """Load the sources declared in ``settings``, and report missing values, outliers and violations per column."""
    csv_paths = _export_csv(Dataset(spark, data_dir), settings["sources"])
    options = RunOptions.from_settings(settings)
    run = run_lake(
        spark,
        csv_paths,
        out_dir or generate_unique_path(spark, "lake"),
        as_of,
        options=options,
    )
    column_stats = explode_report_columns(
        run.lake.reports.read("bronze").filter(f"run_id = {literal(run.run_id)}")
    )
    with_violations = column_stats.join(
        run.lake.reports.violations(run.run_id), ["table_name", "column_name"], "left"
    )
    return with_violations.select(
        *column_stats.columns, "violations"
    ).withColumnRenamed("table_name", "source_name")


def lake_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    previous_run_cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Simulate recovery: stop a run midway through silver on an existing lake, resume it and return table counts."""
    raw = Dataset(spark, data_dir).raw_tables()
    cutoff_filter = f"load_date < {literal(previous_run_cutoff)}"
    root = out_dir or generate_unique_path(spark, "lake")
    previous_run = LakeRun.start(spark, root, as_of)
    previous_run.build(
        {
            name: df.filter(cutoff_filter) if name in LOGS else df
            for name, df in raw.items()
        }
    )

    interrupted_run = LakeRun.start(spark, root, as_of)
    interrupted_run.build(raw, until="silver_dimensions")
    resumed_run = LakeRun.start(spark, root, as_of, interrupted_run.run_id)
    resumed_run.build(raw)
    return build_inventory(resumed_run.lake).drop("produced", "score_sum")


def silver_layer_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all six silver tables, and return an audit of the rows dropped between bronze and silver."""
    dataset = Dataset(spark, data_dir)
    bronze = run_concurrently(spark, SOURCES, dataset.bronze)
    silver = LakeRun.start(spark, out_dir, dataset.as_of).build_silver(bronze)
    return union_with_labels(
        {
            name: audits.audit_dropped_rows(bronze[name], silver[name], SOURCES[name])
            for name in SOURCES
        }
    )


def _store_silver(dataset: Dataset, name: str, out_dir: str | None) -> DataFrame:
    return LakeRun.start(dataset.spark, out_dir, dataset.as_of).produce(
        "silver", name, lambda: dataset.silver(name)
    )


def silver_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the silver users table: the first row per user, with an upper-case country and a plausible age."""
    return _store_silver(Dataset(spark, data_dir), "users", out_dir).select(
        "user_id",
        "line_no",
        "email",
        "subscription_type",
        "join_date",
        "country",
        "age",
        "gender",
    )


def silver_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the silver movies table, deduplicated to the first row per title."""
    return _store_silver(Dataset(spark, data_dir), "movies", out_dir).select(
        "movie_id",
        "line_no",
        "title",
        "genre",
        "release_year",
        "duration",
        "content_rating",
    )


def silver_watch_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the silver watch history: events that reference known users and titles, with a completion flag."""
    return _store_silver(Dataset(spark, data_dir), "watch_history", out_dir).select(
        *PLAY_COLUMNS, "completed"
    )


def watch_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned watch events with title, genre and the user's subscription type, country and first watch date."""
    detail = cleaning.add_first_activity(
        Dataset(spark, data_dir).watch_detail(), "user_id", "watch_date", "first_watch"
    )
    return detail.select(
        *PLAY_COLUMNS, "subscription_type", "country", "title", "genre", "first_watch"
    )


def user_cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw users: impute age and gender, deduplicate by email and remove spending outliers."""
    users = Dataset(spark, data_dir).raw("users")
    return cleaning.clean_accounts(
        users.select("line_no", "user_id", "email", "age", "gender", "monthly_spend")
    )


def _store_gold(
    dataset: Dataset, table: gold.KpiTable, out_dir: str | None
) -> DataFrame:
    return LakeRun.start(dataset.spark, out_dir, dataset.as_of).produce(
        "gold", table.name, lambda: dataset.gold(table)
    )


def gold_user_engagement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write engagement KPIs per user: watch count, minutes watched, completions and a composite score."""
    return _store_gold(Dataset(spark, data_dir), gold.ENGAGEMENT, out_dir)


def gold_content_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write performance KPIs per title: watch count, completion rate, ratings and a composite score."""
    return _store_gold(Dataset(spark, data_dir), gold.CONTENT, out_dir)


def gold_recommendation_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write recommendation KPIs per title: recommendation count, clicks and a relevance score."""
    return _store_gold(Dataset(spark, data_dir), gold.RECOMMENDATIONS, out_dir)


def gold_user_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write retention KPIs per user: recency, frequency and duration of viewing activity."""
    return _store_gold(Dataset(spark, data_dir, as_of), gold.RETENTION, out_dir)


def gold_layer_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the four KPI tables and their summary, and return the summary as a single flattened row."""
    summary = LakeRun.start(spark, out_dir, as_of).build_gold(
        Dataset(spark, data_dir, as_of).kpi_inputs()
    )
    return summary.selectExpr(
        *(f"{table.section}.*" for table in gold.GOLD_TABLES.values())
    )


def gold_table_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the four KPI tables, and return each table's state, row count and column count from the manifest."""
    run = LakeRun.start(spark, out_dir, as_of)
    run.build_gold(Dataset(spark, data_dir, as_of).kpi_inputs())
    gold_manifest = run.lake.manifest().filter("layer = 'gold'")
    return gold_manifest.selectExpr(
        "table_name", "state", "row_count", "size(columns) AS column_count"
    )


def title_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating for each reviewed title."""
    return kpis.compute_review_metrics(Dataset(spark, data_dir).silver("reviews"))
