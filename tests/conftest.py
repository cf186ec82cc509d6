"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import tables
from viewmere.operators.reshape import union_all
from viewmere.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving; results must not depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "8g",
        # Test queries are too short-lived to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[str, list], DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows. Single-column rows may be scalars."""
    return lambda schema, rows: spark.createDataFrame(
        tables.make_arrow_table(schema, rows), schema
    )


@pytest.fixture
def uneven_rows(spark: SparkSession) -> DataFrame:
    """Return sequential IDs in partitions so skewed that merging their partial means causes a rounding error."""
    boundaries = [0, 10_253, 17_045, 17_048, 17_777, 19_001]
    return union_all(
        spark.range(start, end, numPartitions=1).repartition(2)
        for start, end in pairwise(boundaries)
    )


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides the Spark config for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings: Callable[[dict[str, str]], None]) -> None:
    """Disable partition coalescing and automatic broadcast joins so small inputs execute like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to the largest sample dataset, for models that need many training examples."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write edge-case tables with nulls, duplicates, hot keys and boundary values, and return their directory."""
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables with their full schemas and return their directory."""
    return tables.write_tables(tmp_path_factory.mktemp("empty"), {})
