"""Numeric feature scaling. Fitting produces a parameter table that can be stored and applied later."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viewmere.functions.numbers import stddev_sql, mean_sql
from viewmere.functions.sql import literal, quoted
from viewmere.operators.conform import coerce_numerics
from viewmere.operators.quantiles import QUARTILES, exact_quantiles
from viewmere.operators.reshape import (
    create_literal_df,
    aggregate_per_column,
    stack_columns,
)


def _fit_standard(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return aggregate_per_column(
        df,
        columns,
        lambda c: {"center": mean_sql(c), "scale": stddev_sql(c, "stddev_pop")},
    )


def _fit_minmax(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return aggregate_per_column(
        df, columns, lambda c: {"center": f"min({c})", "scale": f"max({c}) - min({c})"}
    )


def _fit_robust(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    quartiles = exact_quantiles(
        stack_columns(df, columns, "double"), "value", QUARTILES, ["column_name"]
    )
    column_names_df = create_literal_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return column_names_df.join(quartiles, "column_name", "left").selectExpr(
        "column_name", "median AS center", "q3 - q1 AS scale"
    )


SCALING_METHODS = {
    "standard": _fit_standard,
    "minmax": _fit_minmax,
    "robust": _fit_robust,
}


def fit_scaler(
    df: DataFrame, columns: Sequence[str], method: str = "standard"
) -> DataFrame:
    """Fit a scaler and return one row per column: ``column_name``, ``method``, ``center`` and ``scale``.

    ``standard`` uses the mean and the population standard deviation, ``minmax`` the minimum and the range,
    ``robust`` the exact median and interquartile range. A scale of 0 is replaced with 1.
    """
    if method not in SCALING_METHODS:
        raise ValueError(
            f"Unknown scaling method {method!r}; choose from {', '.join(SCALING_METHODS)}"
        )
    if not columns:
        return create_literal_df(
            df.sparkSession,
            [],
            "column_name string, method string, center double, scale double",
        )
    fitted = SCALING_METHODS[method](coerce_numerics(df, columns), columns)
    return fitted.selectExpr(
        "column_name",
        f"{literal(method)} AS method",
        "center",
        "IF(scale = 0, 1D, scale) AS scale",
    )


def apply_scaler(df: DataFrame, scaler: DataFrame) -> DataFrame:
    """Replace each fitted column with ``(x - center) / scale``, preserving nulls.

    The scaler has only one row per column, so its parameters are collected and inlined as literals in a projection.
    """
    parameters = {row.column_name: row for row in scaler.collect()}
    scaled = {
        name: expr(f"({quoted(name)} - {literal(row.center)}) / {literal(row.scale)}")
        for name, row in parameters.items()
    }
    return coerce_numerics(df, parameters).withColumns(scaled)


def scale(df: DataFrame, columns: Sequence[str], method: str = "standard") -> DataFrame:
    """Fit a scaler on ``df`` and apply it to the same rows."""
    return apply_scaler(df, fit_scaler(df, columns, method))
