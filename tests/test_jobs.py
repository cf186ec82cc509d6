"""Tests that compare each deterministic job with its reference SQL or the landing files oracle."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait

import pytest
from pyspark.sql import SparkSession

from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.delivered import LandedFiles
from tests.support.event_log import EventLog
from viewmere.catalog import jobs, sql_files

EXACT_JOBS = [
    name for name in jobs() if name in sql_files() or hasattr(LandedFiles, name)
]
# These jobs build a full lake. The lake tests cover them on edge-case and empty tables.
WHOLE_LAKE_JOBS = (
    "lake_full_run",
    "lake_run_absent_sources",
    "lake_restart_after_stop",
    "dashboard_refresh",
)
CASES = [
    (name, data)
    for data in ("sample_dir", "awkward_dir", "empty_dir")
    for name in EXACT_JOBS
    if data == "sample_dir" or name not in WHOLE_LAKE_JOBS
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct|BroadcastNestedLoopJoin|Python|InPandas|InArrow"
)


def check_job(spark: SparkSession, name: str, data_dir: str) -> None:
    result = jobs()[name](spark, data_dir)
    if name in sql_files():
        assert_matches_sql(result, name, data_dir)
    else:
        assert_rows_equal(result, getattr(LandedFiles(data_dir), name)())


@pytest.fixture(scope="module")
def event_log(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[EventLog]:
    with EventLog(spark, tmp_path_factory.mktemp("events")) as log:
        yield log


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest, spark: SparkSession, event_log: EventLog
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, because scheduling overhead dominates on small tables."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if {"checks", "data"} <= {*item.fixturenames}
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data"]): pool.submit(
            check_job, spark, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_reference(checks, name, data):
    checks[name, data].result()


def test_jobs_avoid_cartesian_joins_and_python_udfs(checks, event_log):
    wait(checks.values())
    operators = event_log.steps()
    assert operators["HashAggregate"] and not [
        op for op in operators if re.search(UNSCALABLE_OPERATORS, op)
    ]
