"""Audit reports for data cleaning: dropped rows, removed duplicates and imputed values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from viewmere.functions.sql import literal, named_exprs, quoted
from viewmere.operators.cleaning import drop_null_keys
from viewmere.operators.conform import (
    get_arrival_order_column,
    coerce_numerics,
    select_data_columns,
    nan_to_null,
)
from viewmere.operators.joins import attach_summary, join_dimension
from viewmere.operators.quantiles import MEDIAN, exact_quantiles
from viewmere.operators.reshape import aggregate_per_column, stack_columns
from viewmere.schemas import Source


def audit_dropped_rows(
    bronze_df: DataFrame, silver_df: DataFrame, source: Source
) -> DataFrame:
    """Return a one-row summary of the rows dropped between bronze and silver, by cause.

    Apart from rows with null keys, dimensions drop only duplicate keys and logs drop only orphan rows.
    """
    keys = list(source.foreign_keys) or [source.record_id]
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    counts = bronze_df.selectExpr(
        "count(*) AS rows_in", f"count_if({has_null_key}) AS null_key_rows"
    )
    other_drops = "rows_in - null_key_rows - rows_out"
    duplicates, orphans = (
        ("0L", other_drops) if source.foreign_keys else (other_drops, "0L")
    )
    return attach_summary(
        counts, silver_df.selectExpr("count(*) AS rows_out")
    ).selectExpr(
        "rows_in",
        "null_key_rows",
        f"{duplicates} AS duplicate_key_rows",
        f"{orphans} AS orphan_rows",
        "rows_out",
    )


def audit_dropped_duplicates(df: DataFrame, key: str) -> DataFrame:
    """List each row dropped by deduplication and the columns where it differs from the first row for its key."""
    columns = sorted(select_data_columns(df).columns)
    rows = drop_null_keys(nan_to_null(df), [key]).selectExpr(
        f"{quoted(key)} AS record_id",
        f"{get_arrival_order_column(df)} AS line",
        f"struct({', '.join(map(quoted, columns))}) AS own",
    )
    first_rows = rows.groupBy("record_id").agg(
        *named_exprs(
            kept_line_no="min(line)", kept="min_by(own, line)", rows="count(*)"
        )
    )
    differences = ", ".join(
        f"IF(own.{quoted(c)} <=> kept.{quoted(c)}, NULL, {literal(c)})" for c in columns
    )
    return (
        join_dimension(rows, first_rows.filter("rows > 1"), "record_id")
        .filter("line > kept_line_no")
        .selectExpr(
            "line AS dropped_line_no",
            "record_id",
            "kept_line_no",
            f"concat_ws(',', {differences}) AS differing_columns",
        )
        .selectExpr("*", "differing_columns = '' AS is_exact_copy")
    )


def imputation_effect(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute how median imputation would change each column's mean and standard deviation.

    The imputed column is never built. Its moments are derived by combining those of the non-null values
    with those of the imputed medians.
    """
    numeric_df = coerce_numerics(df, columns)
    medians = exact_quantiles(
        stack_columns(numeric_df, columns, "double"), "value", MEDIAN, ["column_name"]
    )
    moments = aggregate_per_column(
        numeric_df,
        columns,
        lambda c: {
            "cells": "count(*)",
            "known": f"count({c})",
            "mean": f"avg({c})",
            "variance": f"var_pop({c})",
        },
    )
    sum_squares_after = (
        "known * variance + pow(mean - median, 2) * known / cells * (cells - known)"
    )
    return moments.join(medians, "column_name", "left").selectExpr(
        "column_name",
        "median AS fill_value",
        "IF(known = 0, 0L, cells - known) AS imputed_cells",
        "mean AS mean_before",
        "mean + (median - mean) * try_divide(cells - known, cells) AS mean_after",
        "IF(known > 1, sqrt(known * variance / (known - 1)), NULL) AS stddev_before",
        f"IF(cells > 1, sqrt(({sum_squares_after}) / (cells - 1)), NULL) AS stddev_after",
    )
