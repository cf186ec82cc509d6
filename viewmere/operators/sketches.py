"""Approximate aggregates using fixed-size sketches, for tables where exact results would need a full shuffle.

Each task builds a sketch. On large tables, merging all of them in a single task would overload it, so they
are merged in groups first.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from viewmere.functions.sql import literal, named_exprs, quoted, record
from viewmere.functions.times import month_start
from viewmere.operators.cleaning import drop_undated
from viewmere.operators.conform import coerce_numerics, select_data_columns
from viewmere.operators.reshape import aggregate_per_column

# HyperLogLog with 2^14 registers: about 16 kB at most, and a standard error of 0.8%.
_REGISTER_BITS = 14
# KLL quantile sketches are exact up to this many values, with a rank error of about 0.02% beyond that.
_QUANTILE_SKETCH_SIZE = 2**14
_MERGE_GROUPS = 1024


def _distinct_sketch_sql(column: str) -> str:
    """Return HLL sketch SQL. Values are hashed first because the sketch supports few types and skips empty strings."""
    return f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_REGISTER_BITS})"


def _build_partial_sketches(
    df: DataFrame, columns: Sequence[str], sketch_sql: Callable[[str], str]
) -> DataFrame:
    """Return one row per partition group with each column's non-null count (``cells``) and ``sketch``."""
    agg_exprs = {
        name: record(cells=f"count({quoted(name)})", sketch=sketch_sql(quoted(name)))
        for name in columns
    }
    return df.groupBy(
        *named_exprs(_group=f"spark_partition_id() % {_MERGE_GROUPS}")
    ).agg(*named_exprs(**agg_exprs))


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each data column."""
    data = select_data_columns(df)
    return aggregate_per_column(
        _build_partial_sketches(data, data.columns, _distinct_sketch_sql),
        data.columns,
        lambda c: {
            "non_null_count": f"coalesce(sum({c}.cells), 0)",
            "approx_distinct": f"hll_sketch_estimate(hll_union_agg({c}.sketch))",
        },
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per column and percentile with the exact non-null count and the approximate quantile."""
    sketch_size = _QUANTILE_SKETCH_SIZE
    probabilities = literal([percentile / 100 for percentile in percentiles])
    merged = aggregate_per_column(
        _build_partial_sketches(
            coerce_numerics(df, columns),
            columns,
            lambda c: f"kll_sketch_agg_double({c}, {sketch_size})",
        ),
        columns,
        lambda c: {
            "value_count": f"coalesce(sum({c}.cells), 0)",
            "sketch": f"kll_merge_agg_double({c}.sketch, {sketch_size})",
        },
    )
    return (
        merged.selectExpr(
            "*",
            f"IF(value_count = 0, NULL, kll_sketch_get_quantile_double(sketch, {probabilities})) AS at",
        )
        .selectExpr(
            "*", f"posexplode({literal(percentiles)}) AS (position, percent_point)"
        )
        .selectExpr(
            "column_name", "percent_point", "value_count", "at[position] AS estimate"
        )
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return a column's heavy hitters: ``value``, its ``approx_count`` and the exact non-null ``total``.

    Every value with at least ``min_share`` of the total is reported, and none below half of that. The sketch is
    a Misra-Gries summary whose frequency error is less than a quarter of ``min_share``.
    """
    max_reported = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    partial_sketches = _build_partial_sketches(
        df, [column], lambda c: f"approx_top_k_accumulate({c}, {max_tracked})"
    )
    # Without a grouping key, approx_top_k_combine fails in any task that has no rows.
    return (
        partial_sketches.selectExpr(f"{quoted(column)}.*")
        .groupBy(*named_exprs(column_name=literal(column)))
        .agg(
            *named_exprs(
                sketch=f"approx_top_k_combine(sketch, {max_tracked})",
                total="sum(cells)",
            )
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_reported})) AS (value, approx_count)",
            "total",
        )
        .filter(
            f"value IS NOT NULL AND approx_count >= {literal(0.75 * min_share)} * total"
        )
    )


def build_monthly_reach_sketches(watches: DataFrame) -> DataFrame:
    """Return the play count and a mergeable HLL sketch of viewers per title and month."""
    return (
        drop_undated(watches)
        .groupBy("movie_id", month_start("watch_date").alias("watch_month"))
        .agg(*named_exprs(watches="count(*)", viewers=_distinct_sketch_sql("user_id")))
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into each title's plays and estimated viewers by month, by year and overall."""
    labels = "array(date_format(watch_month, 'yyyy-MM'), date_format(watch_month, 'yyyy'), 'all')"
    return (
        sketches.selectExpr("*", f"explode({labels}) AS period_label")
        .groupBy("movie_id", "period_label")
        .agg(
            *named_exprs(
                watches="sum(watches)",
                approx_viewers="hll_sketch_estimate(hll_union_agg(viewers))",
            )
        )
    )
