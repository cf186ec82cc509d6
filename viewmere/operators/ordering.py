"""Deduplication, top-k, ranking and row numbering that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, split, xxhash64

from viewmere.functions.sql import named_exprs, quoted
from viewmere.workspace import ScratchDirectory, materialize

Ordering = Sequence[Column | str]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by``. Null keys form one group.

    Partial aggregation means each task shuffles only one row per key, regardless of the number of duplicates.
    """
    first_value_aggs = {
        name: f"min_by({quoted(name)}, {order_by})"
        for name in df.columns
        if name not in keys
    }
    if not first_value_aggs:
        return df.distinct()
    return (
        df.groupBy(*map(quoted, keys))
        .agg(*named_exprs(**first_value_aggs))
        .selectExpr(*map(quoted, df.columns))
    )


def top_k(
    df: DataFrame,
    k: int,
    order_by: Ordering,
    by: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of the table or of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(f"{name} <= {k}")


def running_total(
    df: DataFrame, weight: str, order_by: Ordering, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``weight_before``, the cumulative weight of the group's preceding rows, and the group's ``weight_total``.

    Rows are range-partitioned into ranges of similar size. Each range is summed independently and offset by the
    total of the preceding ranges, so the only window over an entire group processes one row per range.
    """
    partitioned = df.repartitionByRange(*by, *order_by).selectExpr(
        "*",
        f"struct({', '.join([*by, 'spark_partition_id() AS number'])}) AS _range",
        f"{weight} AS _weight",
    )
    partitioned = materialize(partitioned)
    partition_clause = (
        "PARTITION BY " + ", ".join(f"_range.{name}" for name in by) if by else ""
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(*named_exprs(_weight="sum(_weight)"))
        .selectExpr(
            "_range",
            f"sum(_weight) OVER ({partition_clause} ORDER BY _range.number) - _weight AS _shift",
            f"sum(_weight) OVER ({partition_clause}) AS weight_total",
        )
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn("_so_far", F.sum("_weight").over(cumulative_window))
        .join(offsets, "_range")
        .selectExpr(
            *map(quoted, df.columns),
            "_shift + _so_far - _weight AS weight_before",
            "weight_total",
        )
    )


def add_row_number(
    df: DataFrame, order_by: Ordering, by: Sequence[str] = (), name: str = "place"
) -> DataFrame:
    """Add a 1-based row number over the table or per group. Scales to groups of any size."""
    numbered = running_total(df, "1", order_by, by)
    return numbered.selectExpr(*map(quoted, df.columns), f"weight_before + 1 AS {name}")


def add_nearest_value(
    df: DataFrame,
    value_expr: str,
    key: str,
    order_by: Sequence[str],
    name: str,
    later: bool = False,
) -> DataFrame:
    """Add column ``name`` with the previous non-null ``value_expr`` for the same ``key``, or the next if ``later``.

    ``order_by`` must start with a time column. The window is partitioned by key and day, with a fallback to a daily
    aggregate for values from other days, so a skewed key is never processed in a single window partition.
    """
    direction, boundary_agg = ("DESC", "min_by") if later else ("ASC", "max_by")

    def last_non_null_sql(
        value_col: str, partition_by: str, sort_columns: Sequence[str]
    ) -> str:
        ordering = ", ".join(f"{column} {direction}" for column in sort_columns)
        window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"last({value_col}, true) OVER (PARTITION BY {partition_by} ORDER BY {ordering} {window_frame})"

    with_day = df.selectExpr(
        "*", f"{value_expr} AS _value", f"to_date({order_by[0]}) AS _day"
    )
    boundary_expr = f"{boundary_agg}(_value, struct({', '.join(order_by)})) FILTER (WHERE _value IS NOT NULL)"
    daily_values = with_day.groupBy(key, "_day").agg(*named_exprs(_last=boundary_expr))
    daily_values = daily_values.selectExpr(
        key, "_day", f"{last_non_null_sql('_last', key, ['_day'])} AS _from_other_day"
    )
    same_day_expr = last_non_null_sql("_value", f"{key}, _day", order_by)
    return with_day.join(daily_values, [key, "_day"]).selectExpr(
        *map(quoted, df.columns),
        f"coalesce({same_day_expr}, _from_other_day) AS {name}",
    )


def number_in_file_order(
    df: DataFrame, name: str, scratch: ScratchDirectory | None = None
) -> DataFrame:
    """Add consecutive 0-based row numbers to a direct file scan, ordered by file name and position in the file.

    Rows are staged with their position in their file split, which keeps the numbers stable across retries and parses
    text files only once. Positions are then offset by the row counts of earlier splits, avoiding a sort. A path can be
    larger than the row itself, so only its hash is stored. Pass ``scratch`` to be able to clean up the staged data.
    """
    scratch = scratch or ScratchDirectory(df.sparkSession)
    split_keys = {
        "_file": "xxhash64(input_file_name())",
        "_start": "input_file_block_start()",
        "_task": "spark_partition_id()",
    }
    staged = scratch.stage(
        df.select(
            "*", *named_exprs(**split_keys, _position="monotonically_increasing_id()")
        )
    )
    path_col = explode(split(lit("\n".join(df.inputFiles())), "\n")).alias("path")
    paths = (
        df.sparkSession.range(1, numPartitions=1)
        .select(path_col)
        .withColumn("_file", xxhash64("path"))
    )
    offsets = (
        staged.groupBy(*split_keys)
        .agg(*named_exprs(size="count(*)", first="min(_position)"))
        .join(paths, "_file", "left")
        .selectExpr(
            *split_keys,
            "sum(size) OVER (ORDER BY path, _file, _start, _task) - size - first AS _shift",
        )
    )
    return staged.join(scratch.stage(offsets), list(split_keys)).selectExpr(
        *map(quoted, df.columns), f"_position + _shift AS {quoted(name)}"
    )


def _with_row_indexes(df: DataFrame) -> DataFrame | None:
    """Add ``_path`` and ``_position`` from the file metadata, or return None if the source has no row indexes."""
    try:
        metadata = df.metadataColumn("_metadata")
        if "row_index" not in df.select(metadata).schema[0].dataType.names:
            return None
        return df.select(
            "*",
            metadata["file_path"].alias("_path"),
            metadata["row_index"].alias("_position"),
        )
    except AnalysisException:
        return None


def number_in_place(
    df: DataFrame, name: str, scratch: ScratchDirectory | None = None
) -> DataFrame:
    """Number rows like :func:`number_in_file_order`. The source files must not change while the result is in use.

    Parquet exposes each row's index in its file, so the rows only need to be counted, not staged. Falls back to
    staging for other formats, or when a filter has left gaps in the row indexes.
    """
    scratch = scratch or ScratchDirectory(df.sparkSession)
    if (indexed := _with_row_indexes(df)) is None:
        return number_in_file_order(df, name, scratch)
    file_stats = indexed.groupBy("_path").agg(
        *named_exprs(size="count(*)", first="min(_position)", last="max(_position)")
    )
    offset_expr = "sum(size) OVER (ORDER BY _path) - size - first"
    offsets = scratch.stage(
        file_stats.select(
            *named_exprs(
                _file="xxhash64(_path)",
                _shift=offset_expr,
                gaps="last - first + 1 - size",
            )
        )
    )
    if not offsets.filter("gaps != 0").isEmpty():
        return number_in_file_order(df, name, scratch)
    with_offsets = indexed.withColumn("_file", xxhash64("_path")).join(
        offsets.drop("gaps"), "_file"
    )
    return with_offsets.selectExpr(
        *map(quoted, df.columns), f"_position + _shift AS {quoted(name)}"
    )
