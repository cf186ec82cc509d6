"""Command-line interface. See ``python -m viewmere --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from viewmere.catalog import jobs
from viewmere.config import DEFAULT_AS_OF
from viewmere.filesystem import Folder
from viewmere.plans.dashboard.refresh import refresh_dashboard
from viewmere.plans.ingest.deliveries import snapshot_and_validate
from viewmere.plans.lake.run import STEPS, RunOptions, run_lake
from viewmere.schemas import SOURCES
from viewmere.session import build_session
from viewmere.sources.files import read_landing_folder, read_untyped, write_table
from viewmere.sources.lake import Lake
from viewmere.workspace import generate_run_id


def _run_lake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    exports = Folder(spark, args.exports)
    settings = (
        json.loads(args.settings.read_text(encoding="utf-8")) if args.settings else {}
    )
    options = RunOptions.from_settings(settings, monthly_folders=args.monthly_folders)
    candidate_paths = (
        (name, path)
        for name in {**SOURCES, **options.declared}
        for path in (f"{name}.csv", name)
    )
    sources = {
        name: exports / path for name, path in candidate_paths if exports.has(path)
    }
    if not sources:
        raise FileNotFoundError(f"{args.exports} holds none of the sources")
    run = run_lake(
        spark,
        sources,
        args.lake,
        args.as_of,
        args.resume,
        args.until,
        not args.single_line,
        options,
    )
    return run.lake.manifest().drop("columns")


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = refresh_dashboard(Lake(spark, args.lake), args.as_of)
    return tables.get("headline_metrics", tables["unreadable_tables"])


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return snapshot_and_validate(
        read_landing_folder(spark, args.landing), args.out, generate_run_id(args.as_of)
    )


def _read(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    df = read_untyped(spark, args.path, args.format)
    return write_table(df, args.result) if args.result else df


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = jobs()[args.name]
    cli_options = {"out_dir": args.out, "as_of": args.as_of}
    job_kwargs = {
        name: value
        for name, value in cli_options.items()
        if name in inspect.signature(job).parameters
    }
    result_df = job(spark, args.data, **job_kwargs)
    return write_table(result_df, args.result) if args.result else result_df


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master; leave out under spark-submit"
    )
    common.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=DEFAULT_AS_OF,
        help="the reporting moment",
    )

    parser = argparse.ArgumentParser(
        prog="viewmere", description="A data lake for subscription video services."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made jobs")

    lake = subparsers.add_parser(
        "lake", parents=[common], help="build bronze, silver and gold from CSV exports"
    )
    lake.add_argument(
        "exports",
        help="a folder with <source>.csv or <source>/ for each delivered source",
    )
    lake.add_argument("lake", help="the lake's folder")
    lake.add_argument(
        "--settings",
        type=Path,
        help="a JSON file with your own sources, their rules, and thresholds",
    )
    lake.add_argument("--resume", metavar="RUN_ID", help="finish a run that stopped")
    lake.add_argument(
        "--until", choices=STEPS, default=STEPS[-1], help="the last step to run"
    )
    lake.add_argument(
        "--single-line",
        action="store_true",
        help="no field has a line break, so files can be split",
    )
    lake.add_argument(
        "--monthly-folders",
        action="store_true",
        help="store the logs in folders by event month",
    )
    lake.set_defaults(run=_run_lake)

    dashboard = subparsers.add_parser(
        "dashboard", parents=[common], help="refresh the chart tables of a lake"
    )
    dashboard.add_argument("lake", help="the lake's folder")
    dashboard.set_defaults(run=_run_dashboard)

    validate = subparsers.add_parser(
        "validate", parents=[common], help="snapshot and validate delivered files"
    )
    validate.add_argument(
        "landing",
        help="a folder with the CSV and JSON files of each source in <source>/",
    )
    validate.add_argument("out", help="the folder for snapshots")
    validate.set_defaults(run=_run_validate)

    read = subparsers.add_parser(
        "read",
        parents=[common],
        help="read CSV or JSON without a schema, inferring its types",
    )
    read.add_argument("path", help="a file, or a folder of files with the same columns")
    read.add_argument(
        "--format", choices=("csv", "json"), help="needed unless the path ends in it"
    )
    read.add_argument("--result", help="a new folder for the typed table, as Parquet")
    read.set_defaults(run=_read)

    job = subparsers.add_parser("job", parents=[common], help="run one ready-made job")
    job.add_argument(
        "name", choices=list(jobs()), metavar="name", help="a name from 'viewmere list'"
    )
    job.add_argument("data", help="a folder with <source>.parquet for each source")
    job.add_argument("--out", help="the folder for the tables that the job stores")
    job.add_argument("--result", help="a new folder for the whole result, as Parquet")
    job.set_defaults(run=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in jobs().items():
            print(f"{name:<38}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewmere").setLevel(logging.INFO)
    args.run(build_session(args.master), args).show(40, truncate=60)
