"""Conform raw rows to the bronze schema: column names, types, missing columns and lineage.

Conforming never drops rows. It fills only missing columns, never null values in existing ones. When a table is
read from files with different headers, ``absent_columns`` lists the columns missing from each row's file.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType

from viewmere.config import COMPLETION_RATIO, PLAUSIBLE_AGES
from viewmere.functions.parsing import parse_as, parse_bit
from viewmere.functions.sql import literal, named_exprs, quoted
from viewmere.operators.joins import join_dimension
from viewmere.operators.ordering import (
    keep_first,
    number_in_file_order,
    number_in_place,
)
from viewmere.schemas import METADATA_COLUMN_TYPES, USERS, WATCH_HISTORY, Source
from viewmere.workspace import ScratchDirectory

ABSENT_COLUMNS = "absent_columns"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


@dataclass(frozen=True)
class Lookups:
    """Lookup tables for deriving missing columns, from :func:`first_watches` and :func:`get_title_runtimes`."""

    first_watches: DataFrame | None = None
    runtimes: DataFrame | None = None


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise :class:`MissingColumnsError` listing all missing ``columns``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
    return df


def apply_aliases(df: DataFrame, source: Source) -> DataFrame:
    """Rename columns to their layer names, keeping the first column if names collide."""
    original_names: dict[str, str] = {}
    for name in df.columns:
        original_names.setdefault(source.aliases.get(name, name), name)
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for new, old in original_names.items())
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise count NaN as a value and sort it above every number."""
    float_columns = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    if not float_columns:
        return df
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(c)}, NULL) AS {quoted(c)}"
                if c in float_columns
                else quoted(c)
            )
            for c in df.columns
        )
    )


def select_data_columns(df: DataFrame) -> DataFrame:
    """Drop metadata columns and replace NaN with null."""
    return nan_to_null(
        df.selectExpr(
            *(quoted(name) for name in df.columns if name not in METADATA_COLUMN_TYPES)
        )
    )


def coerce_column(
    df: DataFrame, name: str, dtype: str, fractional_seconds: bool = False
) -> Column:
    """Coerce a column to ``dtype``, parsing strings and casting other types. Invalid values become null."""
    if df.schema[name].dataType == StringType():
        return parse_as(quoted(name), dtype, fractional_seconds)
    return F.expr(f"try_cast({quoted(name)} AS {dtype})")


def coerce_types(
    df: DataFrame, types: Mapping[str, str], fractional_seconds: bool = False
) -> DataFrame:
    """Coerce columns to their declared types using :func:`coerce_column`."""
    mismatched = [name for name, dtype in df.dtypes if types.get(name, dtype) != dtype]
    return nan_to_null(df).withColumns(
        {
            name: coerce_column(df, name, types[name], fractional_seconds)
            for name in mismatched
        }
    )


def coerce_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Coerce ``columns`` to ``timestamp_ntz``. Invalid values become null."""
    return coerce_types(df, dict.fromkeys(columns, "timestamp_ntz"))


def coerce_numerics(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Coerce ``columns`` to ``double``. Invalid values and NaN become null."""
    return coerce_types(df, dict.fromkeys(columns, "double"))


def to_layer_schema(
    df: DataFrame, source: Source, fractional_seconds: bool = False
) -> DataFrame:
    """Apply the source's layer column names and types. Undeclared columns pass through unchanged."""
    df = require_columns(apply_aliases(df, source), source.required, source.name)
    export_types = dict(zip(source.layer_names, source.columns.values()))
    types = (
        METADATA_COLUMN_TYPES
        | export_types
        | dict.fromkeys(source.times, "timestamp_ntz")
    )
    df = coerce_types(df, types, fractional_seconds)
    return df.withColumns(
        {
            name: (
                parse_bit(name)
                if dtype == "string"
                else F.expr(f"try_cast({name} AS INT)")
            )
            for name, dtype in df.dtypes
            if name in source.flags
        }
    )


def get_arrival_order_column(df: DataFrame) -> str:
    """Return the arrival order column name: the export's ``line_no`` if present, otherwise ``bronze_id``."""
    return "line_no" if "line_no" in df.columns else "bronze_id"


def add_lineage(
    df: DataFrame,
    source_name: str,
    as_of: datetime,
    scratch: ScratchDirectory | None = None,
    files_retained: bool = False,
) -> DataFrame:
    """Add ``data_source``, ``ingestion_timestamp`` and, if not already present, ``bronze_id``.

    Set ``files_retained`` only if the input files outlive the result. This can avoid staging a copy of them.
    """
    if "bronze_id" not in df.columns:
        df = (number_in_place if files_retained else number_in_file_order)(
            df, "bronze_id", scratch
        )
    return df.withColumns(
        {"data_source": lit(source_name), "ingestion_timestamp": F.expr(literal(as_of))}
    )


def standardize_country(users: DataFrame) -> DataFrame:
    """Upper-case the ``country`` column, if present."""
    return (
        users.withColumn("country", F.expr("upper(country)"))
        if "country" in users.columns
        else users
    )


def null_out_of_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Replace values outside ``[low, high]`` with null without dropping rows."""
    if column not in df.columns:
        return df
    value = quoted(column)
    return df.withColumn(
        column,
        F.expr(
            f"IF({value} BETWEEN {literal(low)} AND {literal(high)}, {value}, NULL)"
        ),
    )


def standardize_users(users: DataFrame) -> DataFrame:
    """Upper-case the country and replace implausible ages with null."""
    return null_out_of_range(standardize_country(users), "age", *PLAUSIBLE_AGES)


def _may_lack_column(df: DataFrame, column: str) -> bool:
    return column not in df.columns or ABSENT_COLUMNS in df.columns


def _fill_absent_columns(df: DataFrame, fill_exprs: Mapping[str, str]) -> DataFrame:
    filled = {}
    for name, expr in fill_exprs.items():
        if name not in df.columns:
            filled[name] = F.expr(expr)
        elif ABSENT_COLUMNS in df.columns:
            filled[name] = F.expr(
                f"IF(array_contains({ABSENT_COLUMNS}, {literal(name)}), {expr}, {quoted(name)})"
            )
    return df.withColumns(filled)


def add_default_columns(df: DataFrame, source: Source) -> DataFrame:
    """Fill missing optional columns with the source's default values."""
    return _add_defaults(df, source, source.defaults)


def _add_defaults(df: DataFrame, source: Source, columns: Iterable[str]) -> DataFrame:
    types = source.layer_types
    return _fill_absent_columns(
        df,
        {
            name: f"CAST({literal(source.defaults[name])} AS {types[name]})"
            for name in columns
        },
    )


def first_watches(watches: DataFrame) -> DataFrame:
    """Return the earliest play time for each ``user_id`` as ``first_watch``."""
    return watches.groupBy("user_id").agg(*named_exprs(first_watch="min(watch_date)"))


def get_title_runtimes(movies: DataFrame) -> DataFrame:
    """Return the ``runtime`` from the first row per ``movie_id``, so duplicate titles cannot cause join fan-out."""
    runtime_sql = "duration" if "duration" in movies.columns else "CAST(NULL AS DOUBLE)"
    order_column = get_arrival_order_column(movies)
    return keep_first(
        movies.selectExpr("movie_id", f"{runtime_sql} AS runtime", order_column),
        ["movie_id"],
        order_column,
    ).drop(order_column)


def infer_join_date(
    users: DataFrame, first_plays: DataFrame | None, as_of: datetime
) -> DataFrame:
    """Fill a missing ``join_date`` column with the user's first play time, or ``as_of`` if there is no watch log."""
    if not _may_lack_column(users, "join_date"):
        return users
    if first_plays is None:
        return _fill_absent_columns(users, {"join_date": literal(as_of)})
    joined = join_dimension(
        users,
        first_plays.selectExpr("user_id", "first_watch AS _first_watch"),
        "user_id",
        "left",
    )
    return _fill_absent_columns(joined, {"join_date": "_first_watch"}).drop(
        "_first_watch"
    )


def backfill_watch_duration(watches: DataFrame, runtime_column: str) -> DataFrame:
    """Fill a missing ``watch_duration`` column with the title's runtime from ``runtime_column``."""
    return _fill_absent_columns(watches, {"watch_duration": runtime_column})


def derive_completed(
    watches: DataFrame, runtime_column: str, ratio: float = COMPLETION_RATIO
) -> DataFrame:
    """Derive a missing ``completed`` column: 1 if at least ``ratio`` of the runtime was played, 0 if not or unknown."""
    return _fill_absent_columns(
        watches,
        {
            "completed": f"IF(watch_duration >= {runtime_column} * {literal(ratio)}, 1, 0)"
        },
    )


def apply_runtimes(
    watches: DataFrame, runtimes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join title runtimes to fill missing ``watch_duration`` and ``completed`` columns.

    With ``how="inner"``, the join also drops plays of unknown titles.
    """
    columns = dict.fromkeys([*watches.columns, "watch_duration", "completed"])
    joined = join_dimension(
        watches, runtimes.selectExpr("movie_id", "runtime AS _runtime"), "movie_id", how
    )
    filled = derive_completed(backfill_watch_duration(joined, "_runtime"), "_runtime")
    return filled.selectExpr(*map(quoted, columns))


def enrich(
    df: DataFrame, source: Source, lookups: Lookups, as_of: datetime
) -> DataFrame:
    """Standardise typed rows and fill missing columns from lookup tables, falling back to defaults."""
    derived: set[str] = set()
    if source.name == USERS.name:
        df = infer_join_date(standardize_users(df), lookups.first_watches, as_of)
        derived = {"join_date"}
    elif source.name == WATCH_HISTORY.name and lookups.runtimes is not None:
        df = apply_runtimes(df, lookups.runtimes)
        derived = {"watch_duration", "completed"}
    return _add_defaults(
        df, source, [name for name in source.defaults if name not in derived]
    ).drop(ABSENT_COLUMNS)
