"""Data quality jobs. Unless stated otherwise, they run on raw rows with the original source column names."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewmere.config import DEFAULT_AS_OF
from viewmere.functions.sql import literal
from viewmere.operators import (
    audits,
    kpis,
    profiling,
    reports,
    sketches,
    summaries,
    validation,
)
from viewmere.operators.conform import apply_aliases
from viewmere.operators.reshape import union_with_labels, union_all
from viewmere.operators.searches import with_query_text
from viewmere.plans.dataset import Dataset
from viewmere.plans.lake.gold import GOLD_TABLES
from viewmere.schemas import DIMENSIONS, LOGS, SOURCES, Source
from viewmere.sources.files import write_table
from viewmere.sources.report_store import ReportStore
from viewmere.workspace import (
    run_concurrently,
    materialize,
    generate_unique_path,
    generate_run_id,
)

# Tables with entity or event attributes that are candidate model features.
FEATURE_TABLES = ("users", "movies", "watch_history", "recommendation_logs")
# Identifier-like text columns whose values are nearly all unique.
NAME_COLUMNS = ("email", "first_name", "last_name", "title")
IMPUTABLE_COLUMNS = {
    "users": ("age", "monthly_spend", "household_size"),
    "watch_history": ("watch_duration_minutes", "progress_percentage"),
}
MEASURE_COLUMNS = {
    "users": ("age", "monthly_spend"),
    "watch_history": ("watch_duration_minutes", "progress_percentage"),
    "recommendation_logs": ("recommendation_score",),
}
PERCENTILES = (1, 25, 50, 75, 99)


def _run_table_checks(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, Source], DataFrame],
    tables: Iterable[str] = SOURCES,
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return union_with_labels(
        run_concurrently(
            spark, tables, lambda name: check(dataset.raw(name), SOURCES[name])
        )
    )


def _run_column_checks(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, Sequence[str]], DataFrame],
    columns_by_table: Mapping[str, Sequence[str]],
) -> DataFrame:
    return _run_table_checks(
        spark,
        data_dir,
        lambda df, source: check(df, columns_by_table[source.name]),
        columns_by_table,
    )


def _get_columns_by_role(
    get_columns: Callable[[Source], Sequence[str]],
) -> dict[str, list[str]]:
    """Map each source to the raw names of the columns selected by ``get_columns``, omitting sources with none."""
    return {
        name: source.find(get_columns(source), source.columns)
        for name, source in SOURCES.items()
        if get_columns(source)
    }


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per source column and check them against the missing and completeness thresholds."""
    return _run_table_checks(
        spark, data_dir, lambda df, _: profiling.missing_values(df)
    )


def duplicate_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows per source and check them against the duplicate threshold."""
    return _run_table_checks(
        spark, data_dir, lambda df, _: profiling.profile_duplicate_rows(df)
    )


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each combination of null columns occurs in each source."""
    return _run_table_checks(
        spark, data_dir, lambda df, _: profiling.count_null_patterns(df)
    )


def zscore_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values more than three standard deviations from the mean in each profiled numeric column."""
    return _run_column_checks(
        spark,
        data_dir,
        profiling.zscore_outliers,
        _get_columns_by_role(lambda source: source.numbers),
    )


def zscore_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record counted as a z-score outlier, for inspection."""
    numeric_columns = _get_columns_by_role(lambda source: source.numbers)

    def find_outliers(df: DataFrame, source: Source) -> DataFrame:
        line_no_expr = (
            "line_no" if "line_no" in df.columns else "CAST(NULL AS BIGINT) AS line_no"
        )
        return profiling.find_outlier_rows(
            df,
            numeric_columns[source.name],
            [line_no_expr, f"{source.record_id} AS record_id"],
        )

    outliers_df = _run_table_checks(spark, data_dir, find_outliers, numeric_columns)
    return outliers_df.select(
        "table_name", "column_name", "line_no", "record_id", "observed", "z_score"
    )


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full distribution of each profiled categorical column and flag its five most frequent values."""
    counts_df = _run_column_checks(
        spark,
        data_dir,
        profiling.category_counts,
        _get_columns_by_role(lambda source: source.categories),
    )
    return profiling.rank_categories(counts_df, ["table_name", "column_name"])


def date_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date and the missing and distinct counts of each source's date column."""
    return _run_column_checks(
        spark,
        data_dir,
        profiling.date_ranges,
        _get_columns_by_role(lambda source: source.times),
    )


def high_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of each feature table's numeric columns and flag highly correlated pairs."""
    return _run_table_checks(
        spark,
        data_dir,
        lambda df, _: profiling.compute_correlations(
            df, profiling.get_numeric_columns(df)
        ),
        FEATURE_TABLES,
    )


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cardinality of each categorical string column and flag it if too high to encode."""
    categorical_columns = {
        table: [
            name
            for name, dtype in SOURCES[table].columns.items()
            if dtype == "string"
            and not name.endswith("_id")
            and name not in NAME_COLUMNS
        ]
        for table in FEATURE_TABLES
    }
    return _run_column_checks(
        spark, data_dir, profiling.cardinality, categorical_columns
    )


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure the age of each log's latest load and the arrival lag of its rows."""
    return _run_table_checks(
        spark,
        data_dir,
        lambda df, source: validation.measure_freshness(df, source.times[0], as_of),
        LOGS,
    )


def required_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source table has the columns the lake expects, and count their missing values."""
    return _run_table_checks(
        spark,
        data_dir,
        lambda df, source: validation.validate_required(
            apply_aliases(df, source), source.checked
        ),
    )


def business_rule_violations(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the records that violate each business rule on plans, ages, dates, spend and durations."""
    rules = validation.build_business_rules(as_of)
    return _run_table_checks(
        spark,
        data_dir,
        lambda df, source: validation.check_rules(
            apply_aliases(df, source), rules[source.name]
        ),
        rules,
    )


def _get_parent_tables(
    raw_tables: Mapping[str, DataFrame], log_name: str
) -> dict[str, DataFrame]:
    return {
        key: raw_tables[parent] for key, parent in LOGS[log_name].foreign_keys.items()
    }


def orphan_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check every foreign key in the logs and write out the rows that reference an unknown user or title."""
    raw_tables = Dataset(spark, data_dir).raw_tables()
    output_path = generate_unique_path(spark, "orphans", out_dir)

    def check_orphans(name: str) -> DataFrame:
        parent_tables = _get_parent_tables(raw_tables, name)
        orphans_df = write_table(
            validation.find_orphans(raw_tables[name], parent_tables),
            f"{output_path}/{name}",
        )
        return validation.summarize_orphans(
            raw_tables[name], orphans_df, list(parent_tables)
        )

    return union_with_labels(run_concurrently(spark, LOGS, check_orphans))


def duplicate_resolution_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account or title row dropped by deduplication, the row retained instead, and their differences."""
    return _run_table_checks(
        spark,
        data_dir,
        lambda df, source: audits.audit_dropped_duplicates(df, source.record_id),
        DIMENSIONS,
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values median imputation would fill per imputable column, and the effect on its statistics."""
    return _run_column_checks(
        spark, data_dir, audits.imputation_effect, IMPUTABLE_COLUMNS
    )


def layer_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's size, missing value rate and duplicate rate between bronze and silver."""
    dataset = Dataset(spark, data_dir)

    def profile_layer(load_table: Callable[[str], DataFrame]) -> DataFrame:
        return profiling.layer_quality(run_concurrently(spark, SOURCES, load_table))

    return union_with_labels(
        {
            "bronze": profile_layer(dataset.bronze),
            "silver": profile_layer(dataset.silver),
        },
        "layer",
    )


def _save_reports(
    store: ReportStore, tables: Mapping[str, DataFrame], as_of: datetime
) -> str:
    run_id = generate_run_id(as_of)
    run_concurrently(
        store.spark,
        tables,
        lambda name: store.save(tables[name], SOURCES[name], as_of, run_id),
    )
    return run_id


def quality_report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Save a nested quality report for every source and return a summary of the saved reports."""
    store = ReportStore(
        spark, out_dir or generate_unique_path(spark, "quality-reports")
    )
    run_id = _save_reports(store, Dataset(spark, data_dir).raw_tables(), as_of)
    return reports.summarize_reports(store.read().filter(f"run_id = {literal(run_id)}"))


def latest_report_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    previous_as_of: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Save source quality reports for ``as_of`` and ``previous_as_of``, then compare them by column."""
    store = ReportStore(
        spark, out_dir or generate_unique_path(spark, "quality-reports")
    )
    raw_tables = Dataset(spark, data_dir).raw_tables()
    load_filter = f"load_date < {literal(previous_as_of.date())}"
    snapshots = {
        as_of: raw_tables,
        previous_as_of: {
            name: df.filter(load_filter) if name in LOGS else df
            for name, df in raw_tables.items()
        },
    }
    run_concurrently(
        spark,
        snapshots,
        lambda timestamp: _save_reports(store, snapshots[timestamp], timestamp),
    )
    return reports.compare_latest_reports(store.read())


def retention_kpi_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    backdated_as_of: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Audit retention scores at ``as_of`` and for a backdated run, where later plays push scores out of range."""
    dataset = Dataset(spark, data_dir)
    spans_df = kpis.build_user_spans(
        dataset.users, dataset.watches(joined_later="users")
    )
    scores_by_date = {
        run_ts.date(): kpis.score_retention(spans_df, literal(run_ts))
        for run_ts in (as_of, backdated_as_of)
    }
    return union_with_labels(
        {
            day: summaries.audit_retention_scores(df)
            for day, df in scores_by_date.items()
        },
        "as_of_date",
    )


def quality_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build a pass/fail scorecard of source thresholds, foreign keys and gold totals reconciled against silver."""
    dataset = Dataset(spark, data_dir, as_of)
    raw_tables = dataset.raw_tables()

    def run_checks(name: str) -> DataFrame:
        if gold_table := GOLD_TABLES.get(name):
            events_df = dataset.silver(gold_table.logs[0]).filter(gold_table.counted)
            return validation.reconcile_totals(
                dataset.gold(gold_table), gold_table.event_count, events_df
            )
        check_results = [validation.check_thresholds(raw_tables[name])]
        if name in LOGS:
            check_results.append(
                validation.check_foreign_keys(
                    raw_tables[name], _get_parent_tables(raw_tables, name)
                )
            )
        return union_all(check_results)

    results_by_table = run_concurrently(
        spark, [*SOURCES, *GOLD_TABLES], lambda name: materialize(run_checks(name))
    )
    return validation.build_scorecard(union_with_labels(results_by_table))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every source column in a single scan, without shuffling rows."""
    return _run_table_checks(
        spark, data_dir, lambda df, _: sketches.approx_cardinality(df)
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail percentiles of the main numeric columns in a single scan."""
    return _run_column_checks(
        spark,
        data_dir,
        lambda df, columns: sketches.approx_quantiles(df, columns, PERCENTILES),
        MEASURE_COLUMNS,
    )


def approx_frequent_searches(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find queries that make up at least ``min_share`` of all searches, without counting every rare query."""
    searches_df = with_query_text(Dataset(spark, data_dir).raw("search_logs"))
    return sketches.find_frequent_values(searches_df, "query_text", min_share).toDF(
        "query_text", "approx_searches", "total_searches"
    )
