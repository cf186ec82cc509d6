"""Tests that lake runs avoid unnecessary per-row shuffles, sorts and staging without changing results."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.event_log import EventLog
from viewmere.config import DEFAULT_AS_OF
from viewmere.operators import ordering
from viewmere.operators.reports import build_value_profile
from viewmere.plans.lake.run import LakeRun, RunOptions, build_inventory
from viewmere.schemas import SEARCH_LOGS
from viewmere.session import unsorted_joins
from viewmere.sources.files import read_csv
from viewmere.sources.lake import Lake
from viewmere.workspace import ScratchDirectory

HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
NO_REPORTS = RunOptions(report_stages=())


def test_distinct_timestamp_count_avoids_shuffling_every_row_of_dense_log(
    spark, tmp_path
):
    ts_expr = "TIMESTAMP_NTZ '2024-03-10 00:00:00' + CAST(id AS INTERVAL SECOND) AS search_date"
    with EventLog(spark, tmp_path) as log:
        [profile] = build_value_profile(
            spark.range(50_000, numPartitions=2).selectExpr(ts_expr), SEARCH_LOGS
        ).collect()
    assert profile.unique_dates == 50_000 and log.rows_shuffled() < 500


@pytest.mark.parametrize(
    "middle", [datetime(1, 1, 2), datetime(1970, 1, 1), datetime(2024, 3, 10, 2, 30)]
)
def test_distinct_timestamp_count_has_microsecond_precision(frame, middle):
    offsets = [
        timedelta(seconds=s, microseconds=us)
        for s in [*range(-300, 300), 3600]
        for us in (0, 1, 500_000)
    ]
    times = [middle + offset for offset in offsets]
    profile = build_value_profile(
        frame("search_date timestamp_ntz", [*times, *times[::3], None, None]),
        SEARCH_LOGS,
    )
    expected = (
        len(times),
        2,
        min(times).date().isoformat(),
        max(times).date().isoformat(),
    )
    assert_rows_equal(
        profile.select("unique_dates", "invalid_dates", "min_date", "max_date"),
        [expected],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_run_uses_shuffled_hash_join_and_restores_session_config(
    spark, frame, tmp_path
):
    searches = [(f"u{i % 50}", "drama", None) for i in range(500)]
    raw = {
        "users": frame("user_id string", [f"u{i}" for i in range(40)]),
        "search_logs": frame(
            "user_id string, search_query string, search_date timestamp_ntz", searches
        ),
    }
    run = LakeRun.start(spark, f"{tmp_path}/lake", DEFAULT_AS_OF, options=NO_REPORTS)
    with EventLog(spark, tmp_path) as log:
        run.build(raw, until="silver_logs")
    assert run.lake.status("silver", "search_logs").row_count == 400
    assert (
        log.steps()["ShuffledHashJoin"]
        and spark.conf.get(HASH_JOIN_THRESHOLD_KEY, None) is None
    )


def test_existing_hash_join_threshold_is_preserved(spark, settings):
    settings({HASH_JOIN_THRESHOLD_KEY: "0"})
    with unsorted_joins(spark):
        assert spark.conf.get(HASH_JOIN_THRESHOLD_KEY) == "0"
    assert spark.conf.get(HASH_JOIN_THRESHOLD_KEY, None) == "0"


def test_staged_rows_omit_file_path_and_preserve_file_name_order(spark, tmp_path):
    for part, name in enumerate(["a b", "b%20", "c+é", "d", "e#1", "f"]):
        (tmp_path / f"{name}.csv").write_text(f"n\n{2 * part}\n{2 * part + 1}\n")
    scratch = ScratchDirectory(spark)
    numbered = ordering.number_in_file_order(
        read_csv(spark, str(tmp_path), multiline=False), "id", scratch
    )
    assert_rows_equal(numbered, [(str(i), i) for i in range(12)])
    assert ".csv" not in str(
        spark.read.parquet(scratch.folder / "*", mergeSchema=True).collect()
    )


def test_parquet_sources_are_written_once_and_bronze_can_be_rebuilt_from_itself(
    spark, tmp_path
):
    spark.range(3000, numPartitions=3).selectExpr(
        "string(id) AS user_id"
    ).write.parquet(f"{tmp_path}/users")
    expected = [(str(i), i) for i in range(3000)]
    first, second = (
        LakeRun.start(spark, f"{tmp_path}/lake", DEFAULT_AS_OF, options=NO_REPORTS)
        for _ in range(2)
    )
    with EventLog(spark, tmp_path) as log:
        bronze = first.build_bronze({"users": spark.read.parquet(f"{tmp_path}/users")})
    assert 3000 <= log.rows_written() < 3100
    assert_rows_equal(bronze["users"].select("user_id", "bronze_id"), expected)

    files = sorted(tmp_path.glob("lake/bronze/users/*.parquet"))
    stored_ids = [
        user_id
        for file in files
        for user_id in pq.read_table(file)["user_id"].to_pylist()
    ]
    assert_rows_equal(
        second.build_bronze(bronze)["users"].select("bronze_id", "user_id"),
        enumerate(stored_ids),
    )


@pytest.mark.parametrize(
    ("condition", "kept"),
    [
        ("true", range(3000)),
        ("n >= 1500", range(1500, 3000)),
        ("n % 7 = 0", range(0, 3000, 7)),
        ("n < 0", []),
    ],
)
def test_number_in_place_is_contiguous_across_splits_and_filters(
    spark, settings, tmp_path, condition, kept
):
    df = spark.range(3000, numPartitions=3).toDF("n")
    df.write.option("parquet.block.size", 2000).parquet(f"{tmp_path}/rows")
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    numbered = ordering.number_in_place(
        spark.read.parquet(f"{tmp_path}/rows").filter(condition), "id"
    )
    assert_rows_equal(numbered, [(value, i) for i, value in enumerate(kept)])


def test_inventory_detects_duplicates_without_shuffling_every_id(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    ids = spark.range(50_000, numPartitions=2).toDF("bronze_id")
    lake.write("bronze", "users", ids.union(ids.filter("bronze_id < 70")), "first")
    lake.write("silver", "users", ids.filter("bronze_id % 3 = 0"), "first")
    lake.write("silver", "movies", ids.limit(0), "first")
    with EventLog(spark, tmp_path) as log:
        counts = [
            (row.row_count, row.distinct_ids)
            for row in build_inventory(lake).collect()
            if row.produced
        ]
    assert (
        counts == [(50_070, 50_000), (16_667, 16_667), (0, 0)]
        and log.rows_shuffled() < 2000
    )
