"""Helpers for writing Spark SQL expressions safely."""

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Floats become ``DOUBLE`` and datetimes become ``TIMESTAMP_NTZ``."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return (
                f"{float(value)!r}D"
                if math.isfinite(value)
                else f"CAST('{value}' AS DOUBLE)"
            )
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
                + "'"
            )
        case Mapping():
            return (
                "map("
                + ", ".join(f"{literal(k)}, {literal(v)}" for k, v in value.items())
                + ")"
            )
        case Iterable():
            return "array(" + ", ".join(map(literal, value)) + ")"
    raise TypeError(f"No SQL literal for {value!r}")


def named_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword: ``df.agg(*named_exprs(rows="count(*)"))``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def record(**fields: str) -> str:
    """Build a ``named_struct`` SQL expression from the given fields."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )
