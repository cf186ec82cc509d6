"""Categorical feature encoding. Fitted levels are stored in a DataFrame, so there is no cardinality limit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viewmere.functions.sql import literal, named_exprs, quoted
from viewmere.operators.conform import nan_to_null
from viewmere.operators.ordering import add_row_number
from viewmere.operators.reshape import stack_columns
from viewmere.workspace import stage


def fit_levels(
    df: DataFrame, columns: Sequence[str], target: str | None = None
) -> DataFrame:
    """Return one row per ``column_name`` and non-null ``level``, with its ``code`` and the mean of ``target``.

    Codes start at 0 and follow the sorted levels, so they are independent of frequency and row order. The result
    is staged so that Spark can use its actual size to decide whether to broadcast it.
    """
    target_exprs = [f"CAST({quoted(target) if target else 'NULL'} AS DOUBLE) AS target"]
    stacked = stack_columns(nan_to_null(df), columns, "string", target_exprs).filter(
        "value IS NOT NULL"
    )
    levels = stacked.groupBy("column_name", *named_exprs(level="value")).agg(
        *named_exprs(target_mean="avg(target)")
    )
    numbered = add_row_number(levels, ["level"], ["column_name"])
    return stage(
        numbered.selectExpr(
            "column_name", "level", "CAST(place - 1 AS INT) AS code", "target_mean"
        )
    )


def _join_level_field(
    df: DataFrame, levels: DataFrame, columns: Sequence[str], field: str, suffix: str
) -> DataFrame:
    """Look up ``field`` in ``levels`` for each column and add it as ``<column><suffix>``, or null if unmatched."""
    for name in columns:
        lookup = levels.filter(f"column_name = {literal(name)}").selectExpr(
            "level AS _level", f"{field} AS {quoted(name + suffix)}"
        )
        df = df.join(
            lookup, expr(f"CAST({quoted(name)} AS STRING) = _level"), "left"
        ).drop("_level")
    return df


def label_encode(df: DataFrame, levels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column with its level index, ``<column>_code``. Null and unseen values map to -1."""
    encoded = _join_level_field(df, levels, columns, "code", "_code").drop(*columns)
    return encoded.withColumns(
        {
            f"{name}_code": expr(f"coalesce({quoted(name + '_code')}, -1)")
            for name in columns
        }
    )


def target_encode(
    df: DataFrame, levels: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace each column with its level's target mean, ``<column>_mean``. Null and unseen values map to null."""
    return _join_level_field(df, levels, columns, "target_mean", "_mean").drop(*columns)


def one_hot(df: DataFrame, levels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the columns with their one-hot encoding, dropping the first level of each.

    Adds ``flags``, an array of 0/1 flags in column and level order; ``hot_flags``, the ``|``-separated names
    (``<column>_<level>``) of the flags that are set; and ``unseen_levels``, the number of values in the row
    that were not seen during fitting. Null and unseen values are encoded as all zeros.
    """
    flag_counts = dict(
        levels.groupBy("column_name").agg(*named_exprs(flags="count(*) - 1")).collect()
    )
    flag_exprs, name_exprs, unseen_exprs = [], [], []
    for name in columns:
        code_col = quoted(f"{name}_code")
        value_col = quoted(name)
        flag_exprs.append(
            f"transform(array_repeat(0, {flag_counts.get(name, 0)}), (off, i) -> IF({code_col} = i + 1, 1, off))"
        )
        name_exprs.append(
            f"IF({code_col} > 0, concat({literal(name + '_')}, {value_col}), NULL)"
        )
        unseen_exprs.append(
            f"CAST({value_col} IS NOT NULL AND {code_col} IS NULL AS INT)"
        )
    return _join_level_field(
        nan_to_null(df), levels, columns, "code", "_code"
    ).selectExpr(
        *(quoted(name) for name in df.columns if name not in columns),
        f"concat({', '.join(flag_exprs)}) AS flags",
        f"concat_ws('|', {', '.join(name_exprs)}) AS hot_flags",
        f"{' + '.join(unseen_exprs)} AS unseen_levels",
    )
