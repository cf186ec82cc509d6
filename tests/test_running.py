"""Tests for the CLI and the storage of intermediate results."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
)
from tests.test_lake import export
from viewmere import workspace
from viewmere.catalog import jobs
from viewmere.cli import main
from viewmere.sources.lake import Lake


def test_list_command_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(jobs())


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in jobs() if f"`{name}`" not in readme] == []


def test_job_command_writes_tables_and_result_to_output_dirs(
    spark, small_dir, tmp_path
):
    main(
        [
            "job",
            "silver_movies",
            small_dir,
            "--out",
            str(tmp_path),
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), "silver_movies", small_dir
    )
    assert "imdb_rating" in Lake(spark, str(tmp_path)).read("silver", "movies").columns


def test_lake_command_resumes_partial_run(spark, tmp_path):
    export(tmp_path)
    lake = Lake(spark, str(tmp_path / "lake"))
    command = ["lake", str(tmp_path), str(tmp_path / "lake")]
    main([*command, "--until", "bronze"])
    assert lake.tables("silver") == []
    main([*command, "--resume", lake.status("bronze", "users").run_id])
    assert lake.manifest().filter("state = 'complete'").count() == 16


def test_lake_command_ingests_custom_source_from_settings_file(spark, tmp_path):
    schema = {
        "required": ["id"],
        "defaults": {"tier": "low", "note": "-"},
        "numbers": ["a b"],
        "times": ["paid"],
    }
    settings = {
        "sources": {"bills": schema | {"bounds": {"a b": [None, 9]}}},
        "thresholds": {"missing_percentage": 60},
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    (tmp_path / "bills.csv").write_text(
        "id,a b,paid,note,extra\n1,10,2025-01-01,,x\n2,ten,never,,y\n"
    )
    command = [
        "lake",
        str(tmp_path),
        f"{tmp_path}/lake",
        "--settings",
        f"{tmp_path}/settings.json",
    ]
    main(command)
    lake = Lake(spark, f"{tmp_path}/lake")
    expected = [
        (10.0, datetime(2025, 1, 1), None, "low", "x"),
        (None, None, None, "low", "y"),
    ]
    assert_rows_equal(
        lake.read("bronze", "bills").select("a b", "paid", "note", "tier", "extra"),
        expected,
    )
    assert lake.reports.read(
        "bronze"
    ).first().missing_values.columns_above_threshold == ["note"]
    assert (
        lake.reports.violations(lake.status("bronze", "bills").run_id)
        .first()
        .violations
        == 1
    )

    (tmp_path / "bills.csv").write_text("paid\n2025-01-01\n")
    with pytest.raises(ValueError, match="bills lacks required columns: id"):
        main(command)


@pytest.mark.parametrize(
    ("name", "text"),
    [("t.csv", "n,ok\n1,TRUE\n"), ("t.json", '[{"n": 1.0, "ok": true}]')],
)
def test_read_command_infers_schema(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    main(["read", str(tmp_path / name), "--result", f"{tmp_path}/typed"])
    assert spark.read.parquet(f"{tmp_path}/typed").dtypes == [
        ("n", "bigint"),
        ("ok", "boolean"),
    ]


@pytest.mark.parametrize(
    ("max_bytes", "hinted"), [(10**7, True), (10**5, False), (10, False)]
)
def test_broadcasts_only_if_file_and_decoded_sizes_are_within_limit(
    spark, max_bytes, hinted
):
    compressible_df = spark.range(1000, numPartitions=1).selectExpr(
        "repeat('x', 1000) AS text"
    )
    assert (
        "ResolvedHint"
        in get_physical_plan(
            workspace.broadcast_if_small(compressible_df, max_bytes), "extended"
        )
    ) == hinted


def test_stage_writes_to_configured_checkpoint_dir(spark, settings, tmp_path):
    workspace.get_checkpoint_dir(spark)
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert all(
        str(tmp_path) in path for path in workspace.stage(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session)


def test_run_concurrently_completes_other_tasks_after_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, [0, 1, 2], lambda divisor: results.append(2 // divisor)
        )
    assert sorted(results) == [1, 2]
