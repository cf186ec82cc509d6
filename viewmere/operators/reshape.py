"""Reshape between wide and long formats so that any number of columns can be processed in one scan."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewmere.functions.sql import literal, quoted, record


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_labels(
    dfs: Mapping[object, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` that holds each one's key."""
    return union_all(
        df.selectExpr(f"{literal(key)} AS {label_column}", "*")
        for key, df in dfs.items()
    )


def stack_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``column_name`` and ``value`` (cast to ``value_type``), retaining the ``keep`` columns."""
    structs = [
        record(column_name=literal(name), value=f"CAST({quoted(name)} AS {value_type})")
        for name in columns
    ]
    array_expr = f"CAST(array({', '.join(structs)}) AS ARRAY<STRUCT<column_name: STRING, value: {value_type}>>)"
    return df.selectExpr(*keep, f"inline({array_expr})")


def aggregate_rows(df: DataFrame, row_exprs: Iterable[Mapping[str, str]]) -> DataFrame:
    """Compute multiple rows of global aggregates in one scan. The rows are returned even if the input is empty."""
    summary = df.selectExpr(
        f"array({', '.join(record(**exprs) for exprs in row_exprs)}) AS summary"
    )
    return summary.selectExpr("inline(summary)")


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Return one row per column: ``column_name`` and the aggregates ``build_aggs`` returns for its quoted name."""
    return aggregate_rows(
        df,
        [
            {"column_name": literal(name), **build_aggs(quoted(name))}
            for name in columns
        ],
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small config or status DataFrame from SQL literals, so reading it needs no Python worker."""
    structs = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    struct_type = StructType.fromDDL(schema).simpleString()
    return spark.range(1, numPartitions=1).selectExpr(
        f"inline(CAST(array({structs}) AS ARRAY<{struct_type}>))"
    )
