"""End-to-end tests for lake runs: worked examples of every KPI, failures, interruptions and restarts."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import tables
from tests.support.compare import assert_matches_sql, assert_rows_equal, column
from viewmere.functions.parsing import NULL_TOKENS
from viewmere.functions.sql import literal
from viewmere.operators import kpis
from viewmere.operators.conform import MissingColumnsError
from viewmere.plans.dashboard.queries import dashboard_refresh
from viewmere.plans.dashboard.refresh import PANELS, refresh_dashboard
from viewmere.plans.dataset import Dataset
from viewmere.plans.lake.gold import (
    CONTENT,
    ENGAGEMENT,
    GOLD_TABLES,
    RECOMMENDATIONS,
    RETENTION,
)
from viewmere.plans.lake.queries import lake_full_run, lake_run_absent_sources
from viewmere.plans.lake.run import LakeRun, RunOptions, build_inventory, run_lake
from viewmere.schemas import SOURCES
from viewmere.sources import lake as lake_module
from viewmere.sources.lake import Lake, UnfinishedTableError
from viewmere.workspace import get_checkpoint_dir

NOW = datetime(2024, 3, 31, 12)

# Small synthetic dataset with a duplicate key, an invalid age, an invalid date and orphaned foreign keys.
EXPORTS = {
    "users": """user_id,subscription_plan,join_date,country,age
u1,premium,2024-01-01 00:00:00,usa,30
u2,basic,2024-02-01 12:00:00,Canada,12
u3,,2024-01-15 00:00:00,usa,100
u4,standard,,,abc
u1,basic,2024-03-01 00:00:00,mexico,55
,basic,2024-01-01 00:00:00,usa,40
""",
    "movies": """movie_id,title,genre,release_year,duration_minutes
m1,Alpha,Drama,2020,100
m2,Beta,Comedy,2021,50
m3,Gamma,Drama,2019,
m4,Delta,Horror,2022,80
m1,Alpha,Drama,2020,100
""",
    "watch_history": """user_id,movie_id,watch_date,watch_duration
u1,m1,2024-01-11 20:00:00,90
u1,m2,2024-02-10 08:00:00,30
u1,m1,2024-03-11 21:00:00,
u2,m2,2024-02-01 10:00:00,50
u2,m3,2024-02-11 09:00:00,40
u3,m1,2024-03-01 00:00:00,120
u3,m2,not-a-date,10
u9,m1,2024-01-05 00:00:00,100
u1,m9,2024-01-06 00:00:00,60
""",
    "reviews": "user_id,movie_id,rating,review_date\nu1,m1,5,\nu2,m1,4,\nu1,m2,3,\nu1,m2,NA,\n",
    "search_logs": "user_id,search_query,search_date\nu1,alpha,2024-01-11\n",
    "recommendation_logs": "user_id,recommendation_date,movie_id,clicked\n"
    + "".join(
        f"u1,2024-01-01,{fields}\n"
        for fields in ["m1,1", "m1,0", "m1,0", "m1,0", "m2,1", "m2,1", "m3,0"]
    ),
}


def export(folder: Path, **overrides: str) -> dict[str, str]:
    for name, text in (EXPORTS | overrides).items():
        (folder / f"{name}.csv").write_text(text)
    return {name: str(folder / f"{name}.csv") for name in EXPORTS}


def read_json_line(folder: str) -> dict:
    return json.loads("".join(part.read_text() for part in Path(folder).glob("*.json")))


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory) -> LakeRun:
    folder = tmp_path_factory.mktemp("service")
    return run_lake(spark, export(folder), str(folder / "lake"), NOW)


@pytest.fixture(scope="module")
def silver(run):
    return run.lake.load_layer("silver").tables


def test_bronze_keeps_all_rows_in_file_order_with_lineage(run):
    users = run.lake.read("bronze", "users")
    expected = [
        (i, user_id, "users", NOW, "unspecified")
        for i, user_id in enumerate(["u1", "u2", "u3", "u4", "u1", None])
    ]
    assert_rows_equal(
        users.select(
            "bronze_id", "user_id", "data_source", "ingestion_timestamp", "gender"
        ),
        expected,
    )


def test_silver_keeps_first_row_per_key_and_drops_orphans(silver):
    expected = [
        ("u1", "premium", "USA", 30.0),
        ("u2", "basic", "CANADA", None),
        ("u3", None, "USA", 100.0),
        ("u4", "standard", None, None),
    ]
    assert_rows_equal(
        silver["users"].select("user_id", "subscription_type", "country", "age"),
        expected,
    )
    assert column(silver["watch_history"], "completed", "bronze_id") == [
        1,
        0,
        0,
        1,
        0,
        1,
        0,
    ]


def test_silver_cleaning_is_idempotent(spark, silver, tmp_path):
    rebuilt = LakeRun.start(spark, str(tmp_path), NOW).build_silver(silver)
    for name in SOURCES:
        assert_rows_equal(rebuilt[name], silver[name].collect())


@pytest.mark.parametrize(
    ("table", "columns", "expected"),
    [
        (
            ENGAGEMENT,
            "total_watches total_duration avg_duration completed_watches",
            [
                ("u1", 3, 120.0, 60.0, 1, 0.710256),
                ("u2", 2, 90.0, 45.0, 1, 0.607692),
                ("u3", 2, 130.0, 65.0, 1, 0.7),
                ("u4", 0, 0.0, 0.0, 0, 0.0),
            ],
        ),
        (
            CONTENT,
            "total_watches avg_duration completion_rate total_reviews avg_rating",
            [
                ("m1", 3, 105.0, 2 / 3, 2, 4.5, 0.866667),
                ("m2", 3, 30.0, 1 / 3, 1, 3.0, 0.633333),
                ("m3", 1, 40.0, 0.0, 0, 0.0, 0.1),
                ("m4", 0, 0.0, 0.0, 0, 0.0, 0.0),
            ],
        ),
        (
            RECOMMENDATIONS,
            "times_recommended times_clicked click_through_rate",
            [
                ("m1", 4, 1, 0.25, 0.25),
                ("m2", 2, 2, 1.0, 0.5),
                ("m3", 1, 0, 0.0, 0.0),
                ("m4", 0, 0, 0.0, 0.0),
            ],
        ),
        (
            RETENTION,
            "days_to_first_watch days_between_watches total_watches watch_frequency is_active",
            [
                ("u1", 10, 60, 3, 1.5, True, 0.612398),
                ("u2", -1, 9, 2, 20 / 3, False, 0.345),
                ("u3", 46, 0, 1, 0.0, True, 0.155102),
                ("u4", 0, 0, 0, 0.0, False, 0.0),
            ],
        ),
    ],
    ids=list(GOLD_TABLES),
)
def test_kpis_match_worked_examples(run, table, columns, expected):
    assert_rows_equal(
        run.lake.read("gold", table.name).select(
            table.key, *columns.split(), table.score
        ),
        expected,
        1e-6,
    )


def test_summary_is_saved_and_high_score_threshold_is_exclusive(run):
    summary = read_json_line(run.summary_path)
    assert datetime.fromisoformat(summary.pop("timestamp")) == NOW
    assert {
        section: list(metrics.values()) for section, metrics in summary.items()
    } == {
        "user_engagement": pytest.approx([4, 0.504487, 1, 1.75], abs=1e-6),
        "content_performance": pytest.approx([4, 43.75, 1, 0.25]),
        "recommendations": pytest.approx([7, 0.3125, 1]),
        "retention": pytest.approx([2, 0.278125, 17.25, 0]),
    }


def test_every_source_is_profiled_before_and_after_conforming(run):
    raw, bronze = (
        {row.table_name: row for row in run.lake.reports.read(stage).collect()}
        for stage in ("raw", "bronze")
    )
    assert set(raw) == set(bronze) == set(SOURCES)
    assert [
        reports["users"].missing_values.missing_counts["age"]
        for reports in (raw, bronze)
    ] == [0, 2]
    assert raw["movies"].duplicates.total_duplicates == 1
    assert raw["watch_history"].date_ranges["watch_date"].invalid_dates == 1


def test_manifest_records_all_sixteen_tables(run):
    manifest = {
        (row.layer, row.table_name): row
        for row in run.lake.manifest().filter("layer != 'dashboard'").collect()
    }
    assert len(manifest) == 16
    assert {(row.run_id, row.state) for row in manifest.values()} == {
        (run.run_id, "complete")
    }
    assert manifest["silver", "watch_history"].row_count == 7
    assert tuple(manifest["gold", RETENTION.name].columns) == kpis.RETENTION_COLUMNS


def test_retention_score_is_clamped_for_watches_after_as_of_date(silver):
    scored = kpis.score_retention(
        kpis.build_user_spans(silver["users"], silver["watch_history"]),
        literal(datetime(2024, 2, 20)),
    )
    assert_rows_equal(
        scored.filter("user_id = 'u1'").select("raw_score", "retention_score"),
        [(1.8175, 1.0)],
    )


def test_kpis_omit_terms_for_missing_optional_inputs_without_reweighting(silver):
    watch_keys = silver["watch_history"].select("user_id", "movie_id")
    engagement = kpis.user_engagement(silver["users"].select("user_id"), watch_keys)
    assert_rows_equal(
        engagement, [("u1", 3, 0.3), ("u2", 2, 0.2), ("u3", 2, 0.2), ("u4", 0, 0.0)]
    )
    titles = silver["movies"].select("movie_id").filter("movie_id < 'm3'")
    assert_rows_equal(
        kpis.content_performance(titles, watch_keys), [("m1", 3, 0.3), ("m2", 3, 0.3)]
    )
    assert_rows_equal(
        kpis.recommendation_kpis(titles, silver["recommendation_logs"].drop("clicked")),
        [("m1", 4, 0.0), ("m2", 2, 0.0)],
    )


def test_dashboard_refreshes_from_storage(run):
    charts = refresh_dashboard(run.lake)
    assert set(PANELS) - set(charts) == {"action_mix"}
    assert column(charts["top_content"], "title", "place") == [
        "Alpha",
        "Beta",
        "Gamma",
        "Delta",
    ]
    assert dict(charts["headline_metrics"].collect())["active_users_pct"] == 50
    assert charts["layer_quality"].count() == 12
    assert charts["quality_metrics"].filter("metric = 'invalid_dates'").count() == 5


def test_dashboard_skips_unreadable_tables_and_missing_layers(spark, run, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.write("gold", CONTENT.name, run.lake.read("gold", CONTENT.name), "copy")
    corrupt_table_dir = Path(lake.path("gold", ENGAGEMENT.name))
    corrupt_table_dir.mkdir()
    # Deliberately write invalid data to simulate a corrupt Parquet file.
    (corrupt_table_dir / "part-0.parquet").write_text("this is not Parquet")
    charts = refresh_dashboard(lake)
    assert set(charts) & set(PANELS) == {"top_content", "rating_vs_completion"}
    assert_rows_equal(
        charts["unreadable_tables"].drop("reason"), [("gold", ENGAGEMENT.name)]
    )

    lake.record_skip("gold", CONTENT.name, "later", ["movies"])
    refresh_dashboard(lake)
    with pytest.raises(UnfinishedTableError, match=CONTENT.name):
        lake.read("dashboard", "top_content")


def test_run_without_recommendations_skips_their_tables_and_cleans_up_staging(
    spark, settings, tmp_path
):
    sources = {
        name: path
        for name, path in export(tmp_path).items()
        if name != "recommendation_logs"
    }
    get_checkpoint_dir(spark)
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": f"{tmp_path}/work",
        }
    )
    partial_run = run_lake(
        spark, sources, f"{tmp_path}/lake", NOW, options=RunOptions(report_stages=())
    )
    skipped = (
        partial_run.lake.manifest()
        .filter("state != 'complete'")
        .select("table_name", "state")
    )
    assert_rows_equal(
        skipped,
        [
            (name, "skipped")
            for name in ["recommendation_logs"] * 2 + [RECOMMENDATIONS.name]
        ],
    )
    assert RECOMMENDATIONS.section not in read_json_line(partial_run.summary_path)
    assert list((tmp_path / "work").iterdir()) == []


def test_missing_required_column_fails_run_before_any_write(spark, tmp_path):
    sources = export(tmp_path, reviews="user_id,movie_id\nu1,m1\n")
    with pytest.raises(
        MissingColumnsError, match="reviews lacks required columns: rating, review_date"
    ):
        run_lake(spark, sources, str(tmp_path / "lake"), NOW)
    assert not (tmp_path / "lake").exists()


def test_user_deduplication_keeps_first_stored_row_without_line_numbers(
    spark, frame, tmp_path
):
    users = frame(
        "user_id string, join_date date, country string",
        [("u", None, "first"), ("u", None, "again")],
    )
    users.write.parquet(str(tmp_path / "users.parquet"))
    assert_rows_equal(
        Dataset(spark, str(tmp_path)).users.select("user_id", "country"),
        [("u", "FIRST")],
    )


def test_kpi_table_failure_is_recorded_and_does_not_block_other_tables(
    spark, silver, tmp_path
):
    failing_run = LakeRun.start(spark, str(tmp_path), NOW)
    logs_without_movie_id = silver["recommendation_logs"].drop("movie_id")
    with pytest.raises(ExceptionGroup, match=RECOMMENDATIONS.name):
        failing_run.build_gold(silver | {"recommendation_logs": logs_without_movie_id})
    states = dict(failing_run.lake.manifest().select("table_name", "state").collect())
    assert states == dict.fromkeys(GOLD_TABLES, "complete") | {
        RECOMMENDATIONS.name: "failed"
    }
    assert set(read_json_line(failing_run.summary_path)) == {
        "timestamp",
        "user_engagement",
        "content_performance",
        "retention",
    }


def test_restart_completes_run_interrupted_mid_write(
    spark, awkward_dir, tmp_path, monkeypatch
):
    raw = Dataset(spark, awkward_dir).raw_tables()
    write_table = lake_module.write_table

    def fail_mid_write(df, path, *options):
        if path.endswith("silver/watch_history"):
            write_table(df.limit(5), path, *options)
            raise ConnectionError("the cluster went away")
        return write_table(df, path, *options)

    failed_run = LakeRun.start(spark, str(tmp_path), datetime(2026, 1, 1))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(lake_module, "write_table", fail_mid_write)
        failed_run.build(raw)
    with pytest.raises(UnfinishedTableError):
        failed_run.lake.read("silver", "watch_history")
    assert list(failed_run.lake.load_layer("silver").unreadable) == ["watch_history"]

    bronze_files = sorted((tmp_path / "bronze").rglob("*.parquet"))
    LakeRun.start(spark, str(tmp_path), failed_run.as_of, failed_run.run_id).build(raw)
    assert sorted((tmp_path / "bronze").rglob("*.parquet")) == bronze_files
    assert_matches_sql(
        build_inventory(failed_run.lake).drop("produced", "score_sum"),
        "lake_restart_after_stop",
        awkward_dir,
    )


@pytest.mark.parametrize("job", [lake_full_run, lake_run_absent_sources])
def test_edge_case_rows_round_trip_through_csv_except_null_tokens(
    spark, awkward_dir, tmp_path, job
):
    expected_sources = {
        name: [
            {key: None if value in NULL_TOKENS else value for key, value in row.items()}
            for row in rows
        ]
        for name, rows in tables.generate_edge_case_rows().items()
        if name in SOURCES
    }
    assert_matches_sql(
        job(spark, awkward_dir),
        job.__name__,
        tables.write_tables(tmp_path, expected_sources),
    )


def test_logs_can_be_partitioned_by_month_and_rerun_removes_stale_partitions(
    spark, tmp_path
):
    options = RunOptions(report_stages=(), monthly_folders=True)
    root = tmp_path / "lake"

    def list_month_partitions() -> list[str]:
        return sorted(
            path.name.partition("=")[2]
            for path in (root / "silver" / "watch_history").glob("event_month=*")
        )

    run_lake(spark, export(tmp_path), str(root), NOW, options=options)
    assert list_month_partitions() == ["2024-01", "2024-02", "2024-03", "undated"]
    sources = export(
        tmp_path, watch_history="user_id,movie_id,watch_date\nu1,m1,2024-02-02\n"
    )
    second_run = run_lake(spark, sources, str(root), NOW, options=options)
    assert list_month_partitions() == ["2024-02"]
    assert column(
        second_run.lake.read("gold", ENGAGEMENT.name), "total_duration", "user_id"
    ) == [100, 0, 0, 0]


def test_lake_and_dashboard_build_from_empty_sources(spark, empty_dir):
    assert_matches_sql(
        dashboard_refresh(spark, empty_dir), "dashboard_refresh", empty_dir
    )
