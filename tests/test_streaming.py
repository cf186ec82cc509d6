"""Tests for streaming jobs with out-of-order rows and a crash between a micro-batch write and its checkpoint."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.delivered import LandedFiles
from tests.support.event_log import EventLog
from viewmere.schemas import SOURCES
from viewmere.sources.batch_tables import BatchTable
from viewmere.streaming import queries, runner
from viewmere.streaming.attribution import ClickToWatchAttribution
from viewmere.streaming.ingest import WatchDeduplicator
from viewmere.streaming.metrics import DeliveryMonitor


@pytest.fixture
def rough_ride(monkeypatch):
    """Split deliveries by hash instead of date, and crash and restart the job after its first write of batch 1."""
    original_append = BatchTable.append
    original_start = runner.start
    crashes = []

    def split_by_hash(data, name):
        raw_df = data.raw(name)
        return [
            raw_df.filter(
                f"pmod(xxhash64(monotonically_increasing_id()), 3) = {bucket}"
            )
            for bucket in range(3)
        ]

    def append_then_crash(table, df, batch_id):
        original_append(table, df, batch_id)
        if batch_id == 1 and not crashes:
            crashes.append(table)
            raise ConnectionError("the cluster went away")

    def start_and_restart(stream, sink, checkpoint_dir):
        try:
            original_start(stream, sink, checkpoint_dir).awaitTermination()
        except StreamingQueryException as error:
            assert "the cluster went away" in str(error)
        return original_start(stream, sink, checkpoint_dir)

    monkeypatch.setattr(queries, "_history", split_by_hash)
    monkeypatch.setattr(BatchTable, "append", append_then_crash)
    monkeypatch.setattr(runner, "start", start_and_restart)
    yield
    assert crashes


@pytest.mark.usefixtures("rough_ride")
@pytest.mark.parametrize(
    "job",
    [
        queries.stream_silver_watches,
        queries.stream_watch_dedup,
        queries.stream_user_engagement_upsert,
        queries.stream_hourly_genre_activity,
        queries.stream_quality_monitor,
        queries.stream_click_to_watch,
    ],
)
def test_recovers_without_data_loss_or_duplicates(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), job.__name__, awkward_dir)


@pytest.mark.usefixtures("rough_ride")
def test_bronze_ingest_loads_files_once_with_unique_ids_and_retains_rejects(
    spark, awkward_dir, tmp_path
):
    assert_rows_equal(
        queries.stream_bronze_ingest(spark, awkward_dir, str(tmp_path)),
        LandedFiles(awkward_dir).stream_bronze_ingest(),
    )
    for name in SOURCES:
        ids = (
            BatchTable(spark, f"{tmp_path}/bronze/{name}")
            .read()
            .select("bronze_id")
            .collect()
        )
        assert len(ids) == len(set(ids)) > 0
    file_log = BatchTable(spark, f"{tmp_path}/file_log").read().collect()
    assert all(
        (entry.rejected_body is None) == (entry.status == "loaded")
        for entry in file_log
    )


def test_backfill_rerun_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        result_df = queries.stream_silver_watches(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result_df, "stream_silver_watches", awkward_dir)


def test_monitor_alerts_on_duplicates_across_batches(spark, frame, tmp_path):
    play = {
        "user_id": "u",
        "movie_id": "m",
        "watch_date": datetime(2025, 1, 1),
        "watch_duration_minutes": 5.0,
    }
    plays = [
        play | {"session_id": f"s{i}", "load_date": date(2025, 1, 2)} for i in range(19)
    ]
    alerts = []
    monitor = DeliveryMonitor(spark, str(tmp_path), alert=alerts.extend)
    for batch_id, rows in enumerate([plays, plays[:1], plays[:1]]):
        monitor(frame(runner.STREAM_SCHEMAS["watch_history"], rows), batch_id)
    assert [
        (alert.total_records, alert.total_duplicates, alert.missing_alert)
        for alert in alerts
    ] == [(21, 2, False)]


def test_attribution_deduplicates_pair_across_months_without_scanning_other_months(
    spark, frame, tmp_path
):
    def make_events(day: date, n_plays: int):
        rows = [("click", "r", "u", "m", day)] + [
            ("play", f"s{i}", "u", "m", day) for i in range(n_plays)
        ]
        return frame(
            "kind string, event_id string, user_id string, movie_id string, day date",
            rows,
        )

    job = ClickToWatchAttribution(spark, f"{tmp_path}/job")
    job(make_events(date(2025, 1, 5), 1000), 0)
    with EventLog(spark, tmp_path) as log:
        job(make_events(date(2025, 6, 5), 1), 1)
    assert log.rows_read() < 50
    assert_rows_equal(
        job.distinct_matches(), [("r", f"s{i}", "u", "m", 0) for i in range(1000)]
    )


def test_running_query_processes_new_deliveries(spark, frame, tmp_path: Path):
    schema = runner.STREAM_SCHEMAS["watch_history"]
    landing_zone = runner.Inbox(spark, str(tmp_path / "inbox"), schema)
    job = WatchDeduplicator(spark, str(tmp_path))
    landing_zone.deliver(frame(schema, [{"session_id": "a"}]), "monday")
    query = runner.start(
        landing_zone.stream(), job, str(tmp_path / "progress"), every="1 second"
    )
    try:
        query.processAllAvailable()
        landing_zone.deliver(
            frame(schema, [{"session_id": "a"}, {"session_id": "b"}]), "tuesday"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.table.read().select("session_id"), [("a",), ("b",)])
