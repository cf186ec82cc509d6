"""Column type inference for schemaless files, based on all values in each column.

The first matching type is used: ``double`` for an all-null column, ``boolean``, ``bigint`` if every record has a
64-bit integer, ``double`` for other numbers, and ``string`` for anything else, including dates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, struct, when

from viewmere.functions.parsing import parse_number, parse_integer
from viewmere.functions.sql import named_exprs
from viewmere.sources.csv_bodies import explode_csv_records
from viewmere.sources.json_bodies import explode_json_values

_INFERRED_TYPE_SQL = """CASE
    WHEN filled = 0 THEN 'double'
    WHEN flags = filled THEN 'boolean'
    WHEN wholes = record_count THEN 'bigint'
    WHEN numbers = filled THEN 'double'
    ELSE 'string'
END"""


def _compute_type_stats(
    cells: DataFrame,
    group_keys: Sequence[str],
    boolean_sql: str,
    integer_predicate: str,
) -> DataFrame:
    """Count each column's non-null, boolean, integer and numeric ``cell`` values, and compute their sum."""
    parsed_df = cells.select(
        *group_keys,
        "cell",
        parse_number("cell").alias("number"),
        *named_exprs(flag=boolean_sql),
    )
    integer_value = when(
        expr(f"number IS NOT NULL AND {integer_predicate}"), parse_integer("cell")
    )
    counts = named_exprs(
        filled="count(cell)", flags="count(flag)", numbers="count(number)"
    )
    total = named_exprs(total="nanvl(sum(coalesce(number, double(flag))), NULL)")
    return parsed_df.groupBy(*group_keys).agg(
        *named_exprs(cells="count(*)"),
        *counts,
        count(integer_value).alias("wholes"),
        *total,
    )


def _compute_csv_type_stats(cells: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute CSV type stats: booleans are case-insensitive true/false; integers have no decimal point or exponent."""
    return _compute_type_stats(
        cells,
        group_keys,
        r"IF(cell RLIKE r'\A(?i:true|false)\z', boolean(cell), NULL)",
        "NOT cell RLIKE '[.eE]'",
    )


def _infer_types_from_stats(
    stats_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    types_df = stats_df.fillna(0, ["record_count", "filled"]).selectExpr(
        "*", f"{_INFERRED_TYPE_SQL} AS inferred_type"
    )
    return types_df.selectExpr(
        *group_keys,
        "inferred_type",
        "record_count",
        "record_count - filled AS null_count",
        "IF(inferred_type = 'string', NULL, total) AS value_sum",
    )


def infer_text_column_types(cells: DataFrame) -> DataFrame:
    """Return the ``inferred_type`` for each ``column_name`` of a CSV table unpivoted to one ``cell`` per row."""
    return _infer_types_from_stats(
        _compute_csv_type_stats(cells, ["column_name"]).withColumnRenamed(
            "cells", "record_count"
        ),
        ["column_name"],
    )


def infer_csv_column_types(parsed_df: DataFrame) -> DataFrame:
    """Return each column's type, record count, null count and sum for each valid file from ``parse_csv_bodies``.

    For duplicate column names, the first occurrence is used. The sum of a boolean column is its count of true values.
    """
    group_keys = ["file_id", "column_name"]
    first_positions_sql = "transform(array_distinct(header), c -> struct(c AS column_name, array_position(header, c) AS place))"
    valid_files = parsed_df.filter("problem IS NULL").selectExpr(
        "file_id", "records", f"{first_positions_sql} AS columns"
    )
    cells = (
        explode_csv_records(valid_files)
        .selectExpr("*", "inline(columns)")
        .selectExpr(*group_keys, "get(cells, int(place) - 1) AS cell")
    )
    columns = valid_files.selectExpr(
        "file_id", "inline(columns)", "bigint(size(records)) AS record_count"
    )
    return _infer_types_from_stats(
        columns.join(_compute_csv_type_stats(cells, group_keys), group_keys, "left"),
        group_keys,
    )


def infer_json_column_types(parsed_df: DataFrame, table: str = "file_id") -> DataFrame:
    """Like :func:`infer_csv_column_types`, for ``parse_json_bodies``. Groups files by the SQL expression ``table``."""
    group_keys = ["file_id", "column_name"]
    values = explode_json_values(parsed_df).withColumns(
        {"file_id": expr(table), "record": struct("file_id", "record_no")}
    )
    record_counts = values.groupBy("file_id").agg(
        *named_exprs(record_count="count(DISTINCT record)")
    )
    columns = parsed_df.filter("problem IS NULL").selectExpr(
        f"{table} AS file_id", "explode(header) AS column_name"
    )
    columns_with_counts = columns.distinct().join(record_counts, "file_id", "left")
    return _infer_types_from_stats(
        columns_with_counts.join(
            _compute_type_stats(values, group_keys, "flag_value", "true"),
            group_keys,
            "left",
        ),
        group_keys,
    )
