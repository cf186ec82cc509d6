"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from viewmere.catalog import build_job_sql

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def fetch_sql_rows(
    job_name: str, data_dir: str | Path, query: str = "SELECT * FROM result"
) -> list[tuple]:
    """Run ``query`` with the job's reference SQL available as the CTE ``result`` and return the rows."""
    return (
        connect(data_dir)
        .sql(f"WITH result AS ({build_job_sql(job_name)}) {query}")
        .fetchall()
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared within a tolerance."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        matches = len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
        assert (
            matches
        ), f"got {left}, expected {right} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, job_name: str, data_dir: str | Path) -> None:
    """Assert that ``result`` has the same columns, types and rows as the job's reference SQL."""
    expected = connect(data_dir).sql(build_job_sql(job_name))
    dtypes = [
        (name, SPARK_TYPES.get(str(dtype), dtype))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert result.dtypes == dtypes, f"got {result.dtypes}, expected {dtypes}"
    assert_rows_equal(result, expected.fetchall())


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. After ``collect()``, this is the final executed plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def column(df: DataFrame, name: str, order_by: str = "id") -> list:
    """Collect the values of column ``name``, sorted by ``order_by``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]
