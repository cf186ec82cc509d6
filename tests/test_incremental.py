"""Tests for batch tables and incremental jobs: replays, partial writes, compaction and batch boundaries."""

from datetime import datetime
from itertools import count
from pathlib import Path

import pytest

from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
)
from viewmere.filesystem import Folder
from viewmere.plans.incremental import queries
from viewmere.plans.incremental.tables import DailyViewing
from viewmere.plans.subscriptions.history import SubscriptionHistory
from viewmere.plans.subscriptions.queries import subscription_history_build
from viewmere.sources.batch_tables import (
    BatchTable,
    DeduplicatedTable,
    KeyedTable,
    MonthlyTable,
    TotalsTable,
)


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def test_replayed_batch_id_is_ignored_even_with_different_data(spark, frame, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    for batch_id, value in [("2025-01-02", 1), (7, 2), ("2025-01-02", 3)]:
        table.append(frame("n int", [value]), batch_id)
    assert table.batches() == ["2025-01-02", "7"]
    assert_rows_equal(BatchTable(spark, str(tmp_path)).read(), [(1,), (2,)])


def test_rejects_path_traversal_in_batch_id(spark, frame, tmp_path):
    with pytest.raises(ValueError, match="batch id"):
        BatchTable(spark, str(tmp_path)).append(frame("n int", [1]), "../elsewhere")


def test_uncommitted_batch_is_invisible_and_can_be_retried(
    spark, frame, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path))
    table.append(frame("n int", [1]), 0)

    def fail_write(*_):
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "write_text", fail_write)
        table.append(frame("n int", [2]), 1)
    assert_rows_equal(table.read(), [(1,)])
    table.append(frame("n int", [2]), 1)
    assert_rows_equal(table.read(), [(1,), (2,)])


@pytest.mark.parametrize(
    ("kind", "merge", "written"),
    [
        (KeyedTable, lambda df: df.groupBy("k").sum().toDF("k", "n"), 2),
        (TotalsTable, None, 1),
    ],
)
def test_upserts_write_only_changed_rows_and_survive_compaction(
    spark, frame, tmp_path, kind, merge, written
):
    table = kind(spark, str(tmp_path), ["k"], compact_after=2)
    for batch_id, keys in [
        (9, "abc"),
        (3, "a"),
        (5, "ad"),
        (9, "abc"),
        (1, "b"),
        (3, "a"),
    ]:
        table.upsert(
            frame("k string, n bigint", [(key, 1) for key in keys]), batch_id, merge
        )
    assert_rows_equal(table.read(), [("a", 3), ("b", 2), ("c", 1), ("d", 1)])
    assert_rows_equal(table.read_batch(1), [("b", written)])
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 2


@pytest.mark.parametrize("fatal", ["_months", "_batches", "_commits", "_head"])
def test_table_recovers_from_partial_write_of_any_metadata_file(
    spark, frame, tmp_path, monkeypatch, fatal
):
    table = MonthlyTable(spark, str(tmp_path), "t")
    write_text = Folder.write_text

    def append_batch(batch_id: int) -> None:
        table.append(
            frame("n int, t timestamp_ntz", [(batch_id, datetime(2025, 1, 1))]),
            batch_id,
        )

    def fail_mid_write(folder, name, text):
        if not name.startswith(fatal):
            return write_text(folder, name, text)
        if text:
            write_text(folder, name, text[:-1])
        raise ConnectionError("the cluster went away")

    append_batch(0)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "write_text", fail_mid_write)
        append_batch(1)
    append_batch(2)
    assert (
        table.read_months(["2025-01"]).count()
        == table.read().count()
        == 2 + (fatal == "_head")
    )
    append_batch(1)
    assert_rows_equal(table.read_months(["2025-01"]).select("n"), [(0,), (1,), (2,)])


def test_upsert_does_not_list_previous_commits(spark, tmp_path, monkeypatch):
    table = TotalsTable(spark, str(tmp_path), ["id"])
    glob = Folder.glob
    listed_paths = []
    monkeypatch.setattr(
        Folder, "glob", lambda *args: listed_paths.extend(glob(*args)) or glob(*args)
    )
    for batch_id in range(4):
        table.upsert(spark.range(1).selectExpr("id", "1L AS n"), batch_id)
    assert listed_paths == []


def test_key_lookup_pushes_down_range_predicate(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.upsert(frame("k string, n bigint", [(key, 1) for key in "abcde"]), 0)
    matched = table.current_rows_of(frame("k string", ["b", "d"]))
    assert "GreaterThanOrEqual(k,b), LessThanOrEqual(k,d)" in get_physical_plan(
        matched, "formatted"
    )
    assert_rows_equal(matched, [("b", 1), ("d", 1)])


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=1)
    for batch_id, size in enumerate([50_000, 1, 1]):
        table.upsert(
            spark.range(size).selectExpr("id", f"{batch_id} AS version"), batch_id
        )
    assert len(list(tmp_path.glob("commit=*"))) == 3
    assert_rows_equal(table.read().groupBy("version").count(), [(0, 49_999), (2, 1)])


def test_deduplicated_table_drops_late_and_undated_duplicates(spark, frame, tmp_path):
    table = DeduplicatedTable(spark, str(tmp_path), time="t")
    older = ("a", datetime(2024, 1, 1))
    newer = ("a", datetime(2025, 1, 1))
    undated = (None, None)
    batches = [[older, older, undated], [], [newer], [older, undated, newer]]
    insert_counts = [
        table.add(frame("v string, t timestamp_ntz", rows), i).count()
        for i, rows in enumerate(batches)
    ]
    assert insert_counts == [2, 0, 1, 0]
    assert [
        Path(name).parent.name for name in table.read_months(["2024-01"]).inputFiles()
    ] == ["month=2024-01"]
    assert table.read_months(["2030-01"]).collect() == []


def test_late_batch_updates_only_affected_months_and_days(spark, frame, tmp_path):
    def make_watches(*rows):
        return frame(
            "user_id string, watch_date timestamp_ntz, watch_duration double",
            [(*row, 10.0) for row in rows],
        )

    viewing = DailyViewing(spark, str(tmp_path))
    viewing.apply(
        make_watches(
            ("a", datetime(2025, 1, 5)),
            ("a", datetime(2025, 1, 6)),
            ("a", datetime(2025, 2, 7)),
        ),
        "first",
    )
    files_before = list_parquet_files(tmp_path / "watches")
    late_batch = make_watches(
        ("a", datetime(2025, 1, 5)), ("b", datetime(2025, 1, 5)), ("b", None)
    )
    viewing.apply(late_batch, "late")
    files_after = list_parquet_files(tmp_path)
    viewing.apply(late_batch, "late")

    assert files_before <= files_after == list_parquet_files(tmp_path)
    assert {
        path.parent.name
        for path in list_parquet_files(tmp_path / "watches") - files_before
    } == {
        "month=2025-01",
        "month=undated",
    }
    summary = viewing.summary.read().selectExpr(
        "day(watch_day)", "watches", "viewers", "last_delivery"
    )
    assert_rows_equal(
        summary, [(5, 3, 2, "late"), (6, 1, 1, "first"), (7, 1, 1, "first")]
    )


def test_late_billing_events_split_shorten_and_merge_stored_periods(
    spark, frame, tmp_path
):
    history = SubscriptionHistory(spark, str(tmp_path))
    entry_counter = count()

    def apply_events(*events: tuple[int, str | None]):
        rows = [
            ("u", datetime(2025, 1, day), next(entry_counter), plan)
            for day, plan in events
        ]
        history.apply(
            frame(
                "user_id string, event_at timestamp_ntz, entry_no bigint, plan string",
                rows,
            ),
            rows[0][2],
        )
        return history.periods().selectExpr(
            "day(valid_from)", "day(valid_to)", "subscription_type", "end_reason"
        )

    assert_rows_equal(apply_events((1, "A"), (20, "A")), [(1, None, "A", None)])
    split_periods = [
        (1, 5, "A", "change"),
        (5, 10, "B", "cancel"),
        (20, None, "A", None),
    ]
    assert_rows_equal(apply_events((10, None), (5, "B")), split_periods)
    assert_rows_equal(apply_events((10, "A"), (5, "A")), [(1, None, "A", None)])


@pytest.mark.parametrize(
    "job",
    [
        queries.watch_session_upsert,
        queries.content_kpis_incremental_upsert,
        subscription_history_build,
    ],
)
@pytest.mark.parametrize("batches", [1, 5])
def test_results_are_independent_of_batch_boundaries(spark, awkward_dir, job, batches):
    assert_matches_sql(
        job(spark, awkward_dir, batches=batches), job.__name__, awkward_dir
    )
