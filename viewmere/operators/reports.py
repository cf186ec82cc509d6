"""Build nested per-table data quality reports and flatten them into summary tables."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    expr,
    inline,
    lit,
    nanvl,
    struct,
    try_divide,
)

from viewmere.config import THRESHOLDS, QualityThresholds
from viewmere.functions.numbers import stddev_sql, mean_sql
from viewmere.functions.sql import literal, named_exprs, record
from viewmere.operators import profiling
from viewmere.operators.conform import coerce_column, nan_to_null
from viewmere.operators.ordering import top_k
from viewmere.schemas import Source

_SECTION_TYPES = {
    "missing_values": (
        "struct<missing_counts: map<string, bigint>, missing_percentages: map<string, double>, "
        "columns_above_threshold: array<string>>"
    ),
    "duplicates": "struct<total_duplicates: bigint, duplicate_percentage: double, above_threshold: boolean>",
    "outliers": (
        "map<string, struct<mean_value: double, stddev_value: double, outlier_count: bigint, "
        "outlier_percentage: double>>"
    ),
    "value_distributions": (
        "map<string, struct<unique_values: bigint, "
        "top_values: array<struct<place: int, category: string, row_count: bigint, percentage: double>>>>"
    ),
    "date_ranges": (
        "map<string, struct<min_date: date, max_date: date, invalid_dates: bigint, unique_dates: bigint, "
        "has_valid_dates: boolean>>"
    ),
}
REPORT_SCHEMA = (
    "table_name string, timestamp timestamp_ntz, total_records bigint, total_columns int, "
    + ", ".join(f"{name} {data_type}" for name, data_type in _SECTION_TYPES.items())
)
# Number of 64-bit masks per time bucket when counting distinct timestamps. Each bit represents one second.
_SPAN_MASKS = 4


def build_value_profile(df: DataFrame, source: Source) -> DataFrame:
    """Profile a source's numeric, timestamp and categorical columns in a single scan.

    Returns one row per ``kind``, ``column_name`` and ``category`` with its ``row_count``. Numeric columns also get
    a mean and standard deviation, and timestamp columns a range and distinct count. Nearby timestamps that differ
    by whole seconds share one row of bitmasks, which gives exact distinct counts on high-volume logs without
    shuffling every timestamp.
    """
    field_types = {"category": "string", "number": "double", "moment": "timestamp_ntz"}
    declared = dict(zip(field_types, (source.categories, source.numbers, source.times)))
    columns = [
        (kind, name)
        for kind in field_types
        for name in source.find(declared[kind], df.columns)
    ]

    def build_value_struct(position: int, kind: str, name: str) -> Column:
        values = {
            field: lit(None).cast(data_type) for field, data_type in field_types.items()
        } | {kind: coerce_column(df, name, field_types[kind])}
        return struct(
            lit(position), *(value.alias(field) for field, value in values.items())
        )

    def label_sql(index: int) -> str:
        return f"CAST({literal([column[index] for column in columns])} AS ARRAY<STRING>)[position]"

    value_structs = [
        build_value_struct(position, *column) for position, column in enumerate(columns)
    ]
    struct_fields = "position: int, " + ", ".join(
        f"{field}: {data_type}" for field, data_type in field_types.items()
    )
    masks = {
        f"seen_{n}": f"bit_or(IF(tick DIV 64 = {n}, shiftleft(1L, tick % 64), 0L))"
        for n in range(_SPAN_MASKS)
    }
    return (
        nan_to_null(df)
        .select(inline(array(*value_structs).cast(f"array<struct<{struct_fields}>>")))
        .selectExpr("*", "moment - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS elapsed")
        .selectExpr(
            "*", f"int(pmod(CAST(elapsed AS BIGINT), {64 * _SPAN_MASKS})) AS tick"
        )
        .groupBy(
            "position",
            "category",
            *named_exprs(span="elapsed - CAST(tick AS INTERVAL SECOND)"),
        )
        .agg(
            *named_exprs(
                cells="count(*)", mean=mean_sql("number"), spread=stddev_sql("number")
            ),
            *named_exprs(earliest="min(moment)", latest="max(moment)", **masks),
        )
        .groupBy(*named_exprs(kind=label_sql(0), column_name=label_sql(1)), "category")
        .agg(
            *named_exprs(
                row_count="sum(cells)",
                mean_value="max(mean)",
                stddev_value="max(spread)",
                min_date="string(to_date(min(earliest)))",
                max_date="string(to_date(max(latest)))",
                invalid_dates="sum(IF(span IS NULL, cells, 0))",
                unique_dates=" + ".join(f"sum(bit_count({mask}))" for mask in masks),
            )
        )
    )


def extract_category_counts(profile: DataFrame) -> DataFrame:
    """Return the full ``category_counts`` from the output of :func:`build_value_profile`."""
    return profile.filter("kind = 'category'").select(
        "column_name", "category", "row_count"
    )


def _percentage_sql(count: object) -> str:
    return f"100D * {count} / greatest(total_records, 1)"


def _build_distribution_exprs(
    counts: DataFrame, columns: Sequence[str]
) -> dict[str, str]:
    """Build each column's value distribution SQL, collecting only its distinct count (``place`` 0) and top values."""
    distinct_counts = counts.groupBy("column_name").agg(
        *named_exprs(row_count="count(category)", place="0")
    )
    rows = (
        profiling.top_values(counts)
        .unionByName(distinct_counts, allowMissingColumns=True)
        .collect()
        if columns
        else []
    )
    entries = {}
    for name in columns:
        ranked = sorted(
            (row for row in rows if row.column_name == name), key=lambda row: row.place
        )
        value_exprs = [
            f"({row.place}, {literal(row.category)}, {row.row_count}L, {_percentage_sql(row.row_count)})"
            for row in ranked
        ]
        entries[name] = (
            f"({ranked[0].row_count if ranked else 0}L, array({', '.join(value_exprs[1:])}))"
        )
    return entries


def build_quality_report(
    df: DataFrame,
    source: Source,
    as_of: datetime,
    thresholds: QualityThresholds = THRESHOLDS,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Build a nested single-row report of missing values, duplicates, outliers, distributions and date ranges.

    Accepts raw string or typed columns, named as in the source file or the layer. The table is scanned twice: once
    by :func:`build_value_profile` (skipped if ``profile`` is provided) and once for the row-level counts.
    """
    profile = build_value_profile(df, source) if profile is None else profile
    numeric_columns, timestamp_columns = (
        source.find(declared, df.columns) for declared in (source.numbers, source.times)
    )
    column_stats = defaultdict(
        dict,
        {
            row[:2]: row.asDict()
            for row in profile.filter("kind != 'category'").collect()
        },
    )

    entries = {"outliers": {}, "date_ranges": {}}
    outlier_conditions = []
    for position, name in enumerate(numeric_columns):
        mean, stddev = (
            literal(column_stats["number", name].get(field))
            for field in ("mean_value", "stddev_value")
        )
        abs_z_score = F.abs(
            try_divide(coerce_column(df, name, "double") - expr(mean), expr(stddev))
        )
        outlier_conditions.append(
            nanvl(abs_z_score, lit(0.0)) > thresholds.outlier_deviations
        )
        entries["outliers"][
            name
        ] = f"({mean}, {stddev}, tallies[{position}], {_percentage_sql(f'tallies[{position}]')})"
    for name in timestamp_columns:
        min_date, max_date = (
            literal(column_stats["moment", name].get(field))
            for field in ("min_date", "max_date")
        )
        invalid_count, distinct_count = (
            column_stats["moment", name].get(field, 0)
            for field in ("invalid_dates", "unique_dates")
        )
        entries["date_ranges"][
            name
        ] = f"({min_date}, {max_date}, {invalid_count}L, {distinct_count}L, {distinct_count > 0})"
    categorical_columns = source.find(source.categories, df.columns)
    entries["value_distributions"] = _build_distribution_exprs(
        extract_category_counts(profile), categorical_columns
    )

    def section_sql(name: str) -> str:
        map_exprs = [
            f"map({literal(column)}, {entry})"
            for column, entry in entries[name].items()
        ] or ["map()"]
        return f"map_concat({', '.join(f'CAST({map_expr} AS {_SECTION_TYPES[name]})' for map_expr in map_exprs)}) AS {name}"

    exceeds_threshold = f"100 * cells > {thresholds.missing_percentage} * total_records"
    missing_values_expr = record(
        missing_counts="missing_counts",
        missing_percentages=f"transform_values(missing_counts, (name, cells) -> {_percentage_sql('cells')})",
        columns_above_threshold=f"sort_array(map_keys(map_filter(missing_counts, (name, cells) -> {exceeds_threshold})))",
    )
    return profiling.compute_quality_counts(
        df, thresholds, outlier_conditions
    ).selectExpr(
        f"{literal(source.name)} AS table_name",
        f"{literal(as_of)} AS timestamp",
        "total_records",
        "size(missing_counts) AS total_columns",
        f"{missing_values_expr} AS missing_values",
        "duplicates",
        *map(section_sql, ("outliers", "value_distributions", "date_ranges")),
    )


def summarize_reports(reports: DataFrame) -> DataFrame:
    """Flatten each report into one row of totals and threshold breaches."""

    def map_sum_sql(section: str, field_suffix: str = "") -> str:
        return f"aggregate(map_values({section}), 0L, (total, entry) -> total + entry{field_suffix})"

    return reports.selectExpr(
        "table_name",
        "total_records",
        "total_columns",
        f"{map_sum_sql('missing_values.missing_counts')} AS missing_cells",
        "array_join(missing_values.columns_above_threshold, ',') AS columns_above_threshold",
        "duplicates.total_duplicates",
        "duplicates.duplicate_percentage",
        "duplicates.above_threshold AS duplicates_above_threshold",
        f"{map_sum_sql('outliers', '.outlier_count')} AS outlier_cells",
        f"{map_sum_sql('date_ranges', '.invalid_dates')} AS invalid_dates",
    )


def explode_report_columns(reports: DataFrame) -> DataFrame:
    """Return one row per report and column with its missing count and, if numeric, its outlier count."""
    return reports.selectExpr(
        "*", "explode(missing_values.missing_counts) AS (column_name, missing_count)"
    ).selectExpr(
        "table_name",
        "column_name",
        "total_records AS row_count",
        "missing_count",
        "array_contains(missing_values.columns_above_threshold, column_name) AS above_threshold",
        "outliers[column_name].outlier_count AS outlier_count",
    )


def explode_report_metrics(reports: DataFrame, *keep: str) -> DataFrame:
    """Return one row per report, column and metric, for charting data quality over time."""
    metrics = {"missing_percentage": "missing_values.missing_percentages"} | {
        metric: f"transform_values({section}, (name, entry) -> CAST(entry.{metric} AS DOUBLE))"
        for metric, section in [
            ("outlier_percentage", "outliers"),
            ("unique_values", "value_distributions"),
            ("invalid_dates", "date_ranges"),
        ]
    }
    entries = ", ".join(
        record(metric=literal(metric), by_column=values)
        for metric, values in metrics.items()
    )
    return (
        reports.selectExpr(
            *keep, "table_name", "timestamp AS report_time", f"inline(array({entries}))"
        )
        .selectExpr("*", "explode(by_column) AS (column_name, metric_value)")
        .selectExpr(
            *keep, "table_name", "column_name", "metric", "report_time", "metric_value"
        )
    )


def get_latest_reports(reports: DataFrame, count: int = 1) -> DataFrame:
    """Return each table's latest ``count`` reports by timestamp, not write order. ``age`` is 1 for the latest."""
    return top_k(
        reports, count, [desc("timestamp"), desc("run_id")], ["table_name"], "age"
    )


def compare_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the metrics in each table's latest report alongside their values in the previous report."""
    return (
        explode_report_metrics(get_latest_reports(reports, 2), "age")
        .groupBy("table_name", "column_name", "metric")
        .agg(
            *named_exprs(
                report_time="max(IF(age = 1, report_time, NULL))",
                metric_value="max(IF(age = 1, metric_value, NULL))",
                previous_value="max(IF(age = 2, metric_value, NULL))",
            )
        )
        .filter("report_time IS NOT NULL")
    )
