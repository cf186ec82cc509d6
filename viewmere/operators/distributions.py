"""Aggregations for histograms, box plots and bar or pie charts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from viewmere.functions.numbers import percentage
from viewmere.functions.sql import literal, named_exprs, quoted
from viewmere.operators.joins import attach_metrics, attach_summary, join_dimension
from viewmere.operators.ordering import add_row_number, top_k
from viewmere.operators.quantiles import QUARTILES, exact_quantiles


def _select_valid_values(df: DataFrame, column: str, *extra_columns: str) -> DataFrame:
    values = df.selectExpr(*extra_columns, f"CAST({quoted(column)} AS DOUBLE) AS value")
    return values.filter("value IS NOT NULL AND NOT isnan(value)")


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Count rows in equal-width bins between the column's minimum and maximum, including empty bins.

    The last bin includes its upper edge. A constant column has one bin; a column with no valid values has none.
    """
    values = _select_valid_values(df, column)
    bounds = values.selectExpr("min(value) AS low", "max(value) AS high")
    bin_index = f"coalesce(floor(try_divide({bins} * (value - low), high - low)), 0)"
    counts = (
        attach_summary(values, bounds)
        .groupBy(*named_exprs(bin_no=f"CAST(least({bin_index}, {bins - 1}) AS INT)"))
        .agg(*named_exprs(row_count="count(*)"))
    )
    bin_edges = (
        bounds.filter("low IS NOT NULL")
        .selectExpr(
            "*", f"explode(sequence(0, IF(low = high, 0, {bins - 1}))) AS bin_no"
        )
        .selectExpr(
            "bin_no",
            f"low + bin_no * (high - low) / {bins} AS bin_start",
            f"low + (bin_no + 1) * (high - low) / {bins} AS bin_end",
        )
    )
    return attach_metrics(bin_edges, counts, "bin_no")


def compute_box_stats(
    df: DataFrame, column: str, by: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, Tukey whiskers and the outlier count for each non-null group."""
    values = _select_valid_values(df, column, by).filter(f"{by} IS NOT NULL")
    margin = f"{literal(iqr_multiplier)} * (q3 - q1)"
    is_inlier = f"value BETWEEN q1 - {margin} AND q3 + {margin}"
    return (
        join_dimension(values, exact_quantiles(values, "value", QUARTILES, [by]), by)
        .groupBy(by)
        .agg(
            *named_exprs(
                row_count="count(*)",
                **{name: f"max({name})" for name in QUARTILES},
                lower_whisker=f"min(IF({is_inlier}, value, NULL))",
                upper_whisker=f"max(IF({is_inlier}, value, NULL))",
                outlier_count=f"count_if(NOT {is_inlier})",
            )
        )
    )


def compute_value_frequencies(df: DataFrame, label_expr: str) -> DataFrame:
    """Count each non-null value of the SQL expression ``label_expr``, with its percentage of the non-null rows."""
    labels = df.selectExpr(f"{label_expr} AS label").filter("label IS NOT NULL")
    counts = labels.groupBy("label").agg(*named_exprs(row_count="count(*)"))
    counts_with_total = attach_summary(
        counts, counts.selectExpr("sum(row_count) AS all_rows")
    )
    return counts_with_total.withColumn(
        "percentage", percentage("row_count", "all_rows")
    ).drop("all_rows")


def rank_value_frequencies(
    df: DataFrame, label_expr: str, k: int | None = None
) -> DataFrame:
    """Return :func:`compute_value_frequencies` with a frequency rank in ``place``, limited to the top ``k`` if given."""
    frequencies = compute_value_frequencies(df, label_expr)
    order_by = [desc("row_count"), "label"]
    return (
        add_row_number(frequencies, order_by)
        if k is None
        else top_k(frequencies, k, order_by)
    )
