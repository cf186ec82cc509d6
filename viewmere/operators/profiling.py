"""Data quality profiling for a single table. NaN counts as missing, and percentages are relative to all rows.

Each profile covers all of its columns in one scan, or two if it needs to compute a mean first.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import NumericType

from viewmere.config import THRESHOLDS, QualityThresholds
from viewmere.functions.fingerprints import row_fingerprint
from viewmere.functions.numbers import stddev_sql, is_constant, mean_sql, percentage
from viewmere.functions.sql import literal, named_exprs, quoted, record
from viewmere.operators.conform import (
    coerce_dates,
    coerce_numerics,
    select_data_columns,
    nan_to_null,
)
from viewmere.operators.joins import attach_summary, join_dimension
from viewmere.operators.ordering import add_row_number, top_k
from viewmere.operators.reshape import (
    aggregate_rows,
    union_with_labels,
    aggregate_per_column,
    stack_columns,
)
from viewmere.schemas import SOURCES
from viewmere.workspace import materialize

TOP_VALUES = 5
_MASK_BITS = 31


def _check_missing_thresholds(
    counts: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Check the ratio of ``missing_count`` to ``total_records`` against the missing and completeness thresholds."""
    return counts.select(
        "*",
        percentage("missing_count", "total_records").alias("missing_percentage"),
        *named_exprs(
            above_threshold=f"100 * missing_count > {thresholds.missing_percentage} * total_records",
            is_complete=f"100 * missing_count <= (100 - {thresholds.completeness_percentage}) * total_records",
        ),
    )


def missing_values(
    df: DataFrame, thresholds: QualityThresholds = THRESHOLDS
) -> DataFrame:
    """Count missing values per data column and check them against the missing and completeness thresholds."""
    data = select_data_columns(df)
    counts = aggregate_per_column(
        data,
        data.columns,
        lambda c: {
            "total_records": "count(*)",
            "missing_count": f"count(*) - count({c})",
        },
    )
    return _check_missing_thresholds(counts, thresholds)


def compute_quality_counts(
    df: DataFrame,
    thresholds: QualityThresholds = THRESHOLDS,
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``total_records``, per-column ``missing_counts`` and ``duplicates`` as one row, in a single scan.

    ``tallies`` holds the number of rows matching each of the ``conditions``. Only row fingerprints, null
    bitmasks and the condition results are shuffled.
    """
    data = select_data_columns(df)
    masks: dict[str, list[str]] = {}
    missing_count_entries = []
    for index, name in enumerate(data.columns):
        mask, bit = f"nulls_{index // _MASK_BITS}", index % _MASK_BITS
        masks.setdefault(mask, []).append(f"IF({quoted(name)} IS NULL, {2**bit}, 0)")
        missing_count_entries.append(
            f"{literal(name)}, coalesce(sum(copies * bit_get({mask}, {bit})), 0)"
        )
    null_mask_columns = named_exprs(
        **{mask: " | ".join(bits) for mask, bits in masks.items()}
    )
    condition_columns = [
        condition.alias(f"meets_{i}") for i, condition in enumerate(conditions)
    ]
    match_count_exprs = [
        f"coalesce(sum(IF(meets_{i}, copies, 0)), 0)" for i in range(len(conditions))
    ]
    totals = (
        data.groupBy(
            *row_fingerprint(data.schema), *null_mask_columns, *condition_columns
        )
        .agg(*named_exprs(copies="count(*)"))
        .selectExpr(
            "coalesce(sum(copies), 0) AS total_records",
            f"map({', '.join(missing_count_entries)}) AS missing_counts",
            "coalesce(sum(copies - 1), 0) AS repeats",
            f"array({', '.join(match_count_exprs)}) AS tallies",
        )
    )
    duplicate_stats = record(
        total_duplicates="repeats",
        duplicate_percentage="100D * repeats / greatest(total_records, 1)",
        above_threshold=f"100 * repeats > {thresholds.duplicate_percentage} * total_records",
    )
    return totals.selectExpr(
        "total_records", "missing_counts", f"{duplicate_stats} AS duplicates", "tallies"
    )


def profile_missing_and_duplicates(
    df: DataFrame, thresholds: QualityThresholds = THRESHOLDS
) -> DataFrame:
    """Return :func:`missing_values` with the table's :func:`compute_quality_counts` on every row, in a single scan."""
    column_counts = compute_quality_counts(df, thresholds).selectExpr(
        "*", "explode(missing_counts) AS (column_name, missing_count)"
    )
    return _check_missing_thresholds(column_counts, thresholds)


def profile_duplicate_rows(
    df: DataFrame, thresholds: QualityThresholds = THRESHOLDS
) -> DataFrame:
    """Return one row with the count of rows duplicating an earlier one in all data columns, and a threshold flag."""
    return compute_quality_counts(df, thresholds).selectExpr(
        "total_records", "duplicates.*"
    )


def summarize_table_quality(df: DataFrame) -> DataFrame:
    """Return one row with the row and column counts and the percentages of missing values and duplicate rows."""
    total_missing_expr = (
        "aggregate(map_values(missing_counts), 0L, (total, cells) -> total + cells)"
    )
    return compute_quality_counts(df).select(
        *named_exprs(
            total_records="total_records", total_columns="size(missing_counts)"
        ),
        percentage(total_missing_expr, "total_records * size(missing_counts)").alias(
            "missing_percentage"
        ),
        "duplicates.duplicate_percentage",
    )


def layer_quality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`summarize_table_quality` on the source columns of each table in a layer."""

    def select_source_columns(name: str, df: DataFrame) -> DataFrame:
        source = SOURCES.get(name)
        return (
            df.selectExpr(*source.find(source.layer_names, df.columns))
            if source
            else df
        )

    return union_with_labels(
        {
            name: summarize_table_quality(select_source_columns(name, df))
            for name, df in tables.items()
        }
    )


def _with_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    coerced = coerce_numerics(df, columns)
    moments = {
        name: record(mean=mean_sql(quoted(name)), spread=stddev_sql(quoted(name)))
        for name in columns
    }
    return attach_summary(
        coerced, coerced.selectExpr(f"{record(**moments)} AS _moments")
    )


def _z_score_sql(column: str) -> str:
    return f"try_divide({column} - _moments.{column}.mean, _moments.{column}.spread)"


def zscore_outliers(
    df: DataFrame, columns: Sequence[str], thresholds: QualityThresholds = THRESHOLDS
) -> DataFrame:
    """Compute the mean, sample standard deviation and z-score outlier count for each column."""
    summary = aggregate_per_column(
        _with_moments(df, columns),
        columns,
        lambda c: {
            "mean_value": f"max(_moments.{c}.mean)",
            "stddev_value": f"max(_moments.{c}.spread)",
            "outlier_count": f"count_if(nanvl(abs({_z_score_sql(c)}), 0) > {thresholds.outlier_deviations})",
            "rows": "count(*)",
        },
    )
    return summary.withColumn(
        "outlier_percentage", percentage("outlier_count", "rows")
    ).drop("rows")


def find_outlier_rows(
    df: DataFrame,
    columns: Sequence[str],
    id_exprs: Sequence[str],
    thresholds: QualityThresholds = THRESHOLDS,
) -> DataFrame:
    """Return each outlier counted by :func:`zscore_outliers`, with the ``id_exprs`` that identify its row."""
    score_structs = [
        record(
            column_name=literal(c), observed=quoted(c), z_score=_z_score_sql(quoted(c))
        )
        for c in columns
    ]
    scored = _with_moments(df, columns).selectExpr(
        *id_exprs, f"inline(array({', '.join(score_structs)}))"
    )
    return scored.filter(f"nanvl(abs(z_score), 0) > {thresholds.outlier_deviations}")


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` per ``column_name`` and ``category``, including the null category."""
    stacked = stack_columns(nan_to_null(df), columns, "string")
    return stacked.groupBy("column_name", *named_exprs(category="value")).agg(
        *named_exprs(row_count="count(*)")
    )


def _compute_category_shares(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    totals = counts.groupBy(*by).agg(
        *named_exprs(all_rows="sum(row_count)", unique_values="count(category)")
    )
    return join_dimension(counts.filter("category IS NOT NULL"), totals, by).select(
        *by,
        "category",
        "row_count",
        percentage("row_count", "all_rows").alias("percentage"),
        "unique_values",
    )


def rank_categories(
    counts: DataFrame, by: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Return the non-null categories from :func:`category_counts` with their percentage and frequency rank."""
    ranked = add_row_number(
        _compute_category_shares(materialize(counts), by),
        [desc("row_count"), "category"],
        by,
    )
    return ranked.withColumn("in_top_five", F.expr(f"place <= {TOP_VALUES}"))


def compute_value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the full ranked value distribution of each column, regardless of cardinality."""
    return rank_categories(category_counts(df, columns))


def top_values(counts: DataFrame, k: int = TOP_VALUES) -> DataFrame:
    """Return the ``k`` most frequent non-null categories per column from :func:`category_counts`."""
    return top_k(
        counts.filter("category IS NOT NULL"),
        k,
        [desc("row_count"), "category"],
        ["column_name"],
    )


def summarize_stacked(
    stacked: DataFrame, columns: Sequence[str], **aggs: str
) -> DataFrame:
    """Aggregate a long-format table by ``column_name``, with a row for each of ``columns`` even if it has no values."""

    def build_column_aggs(name: str) -> dict[str, str]:
        filter_clause = f"FILTER (WHERE column_name = {literal(name)})"
        return {"column_name": literal(name)} | {
            field: f"{expr} {filter_clause}" for field, expr in aggs.items()
        }

    return aggregate_rows(stacked, map(build_column_aggs, columns))


def cardinality(
    df: DataFrame, columns: Sequence[str], thresholds: QualityThresholds = THRESHOLDS
) -> DataFrame:
    """Compute the exact distinct count per column and flag columns above the cardinality limit for encoding."""
    distinct_counts = summarize_stacked(
        category_counts(df, columns), columns, distinct_values="count(category)"
    )
    return distinct_counts.selectExpr(
        "*", f"distinct_values > {thresholds.category_levels} AS above_limit"
    )


def date_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's min and max date, count of missing or invalid values, and distinct timestamp count."""
    stacked = stack_columns(coerce_dates(df, columns), columns, "timestamp_ntz")
    ranges = summarize_stacked(
        stacked.groupBy("column_name", "value").count(),
        columns,
        earliest="min(value)",
        latest="max(value)",
        invalid="sum(IF(value IS NULL, count, 0))",
        unique_dates="count(value)",
    )
    return ranges.selectExpr(
        "column_name",
        "to_date(earliest) AS min_date",
        "to_date(latest) AS max_date",
        "coalesce(invalid, 0) AS invalid_dates",
        "unique_dates",
        "unique_dates > 0 AS has_valid_dates",
    )


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the table's numeric data columns."""
    return [
        field.name
        for field in select_data_columns(df).schema
        if isinstance(field.dataType, NumericType)
    ]


def compute_correlations(
    df: DataFrame, columns: Sequence[str], thresholds: QualityThresholds = THRESHOLDS
) -> DataFrame:
    """Compute Pearson's r for each column pair over rows where both are non-null; null if either is constant."""
    pair_aggs = []
    for column_a, column_b in combinations(sorted(columns), 2):
        regr_args = f"{quoted(column_a)}, {quoted(column_b)}"
        both_non_null = (
            f"{quoted(column_a)} IS NOT NULL AND {quoted(column_b)} IS NOT NULL"
        )
        either_constant = " OR ".join(
            is_constant(f"IF({both_non_null}, {quoted(name)}, NULL)")
            for name in (column_a, column_b)
        )
        pearson = f"try_divide(regr_sxy({regr_args}), sqrt(regr_sxx({regr_args}) * regr_syy({regr_args})))"
        pair_aggs.append(
            {
                "column_a": literal(column_a),
                "column_b": literal(column_b),
                "pair_count": f"regr_count({regr_args})",
                "correlation": f"IF({either_constant}, NULL, {pearson})",
            }
        )
    correlations = nan_to_null(aggregate_rows(coerce_numerics(df, columns), pair_aggs))
    return correlations.withColumn(
        "is_high",
        F.expr(f"coalesce(abs(correlation) > {thresholds.correlation}, false)"),
    )


def count_null_patterns(df: DataFrame) -> DataFrame:
    """Return the row count and percentage for each observed combination of null columns."""
    data = select_data_columns(df)
    names = sorted(data.columns)
    pattern_expr = (
        "concat_ws(',', "
        + ", ".join(f"IF({quoted(c)} IS NULL, {literal(c)}, NULL)" for c in names)
        + ")"
    )
    null_count_expr = " + ".join(
        f"CAST({quoted(name)} IS NULL AS INT)" for name in names
    )
    counts = data.groupBy(
        *named_exprs(pattern=pattern_expr, null_columns=null_count_expr)
    ).agg(*named_exprs(row_count="count(*)"))
    counts_with_total = attach_summary(counts, df.selectExpr("count(*) AS all_rows"))
    return counts_with_total.withColumn(
        "percentage", percentage("row_count", "all_rows")
    ).drop("all_rows")
