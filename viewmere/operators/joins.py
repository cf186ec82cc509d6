"""Join helpers that handle skewed join keys.

No broadcast hints are used. Spark broadcasts a side that is below its size threshold, and otherwise
shuffles both sides and splits skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from viewmere.functions.numbers import share_of_max
from viewmere.functions.sql import named_exprs, quoted


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose join keys may be skewed, to a ``dimension`` with one or a few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A dimension
    that was just grouped by the join key does not, because Spark reuses its partitioning. ``greatest(key, key)``
    keeps the value but hides that partitioning from the planner, at no cost when the dimension is broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    first_key = quoted(join_keys[0])
    return facts.join(
        dimension.withColumn(join_keys[0], expr(f"greatest({first_key}, {first_key})")),
        join_keys,
        how,
    )


def enforce_foreign_keys(
    facts: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Keep the rows whose foreign keys all have a match. ``parents`` maps each key column to its parent table."""
    columns = facts.columns
    for key, parent in parents.items():
        facts = join_dimension(facts, parent.select(key).distinct(), key, "left_semi")
    return facts.selectExpr(*map(quoted, columns))


def attach_attributes(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Add the requested ``columns`` that exist in ``dimension`` and are not already in ``facts``."""
    new_columns = [
        quoted(name)
        for name in columns
        if name in dimension.columns and name not in facts.columns
    ]
    joined = join_dimension(
        facts, dimension.selectExpr(quoted(join_key), *new_columns), join_key, how
    )
    return joined.selectExpr(*map(quoted, facts.columns), *new_columns)


def attach_metrics(
    dimension: DataFrame, metrics: DataFrame, join_key: str
) -> DataFrame:
    """Left join ``metrics`` to ``dimension``. Missing numeric metrics are filled with 0; others stay null."""
    numeric_columns = [
        f.name
        for f in metrics.schema
        if f.name != join_key and isinstance(f.dataType, NumericType)
    ]
    return dimension.join(metrics, join_key, "left").fillna(0, numeric_columns)


def attach_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row ``summary`` to every row using a scalar subquery."""
    summary_struct = summary.selectExpr("struct(*)").scalar()
    return df.withColumn("_summary", summary_struct).selectExpr(
        "* EXCEPT (_summary)", "_summary.*"
    )


def attach_maxima(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``max_<column>`` for each column, over the whole table or per group. Reads ``df`` twice."""
    maxima = df.groupBy(*by).agg(
        *named_exprs(**{f"max_{name}": f"max({quoted(name)})" for name in columns})
    )
    return join_dimension(df, maxima, by) if by else attach_summary(df, maxima)


def normalize_by_max(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``norm_<column>``: the value divided by the column's maximum, or 0 if the maximum is not positive."""
    normalized_columns = {
        f"norm_{name}": share_of_max(quoted(name), quoted(f"max_{name}"))
        for name in columns
    }
    return (
        attach_maxima(df, columns, by)
        .withColumns(normalized_columns)
        .drop(*(f"max_{name}" for name in columns))
    )
