"""Jobs that read ``landing_files``, the table of files awaiting ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewmere.config import DEFAULT_AS_OF
from viewmere.functions.sql import literal
from viewmere.operators.deliveries import detect_header_drift, identify_sources
from viewmere.plans.dataset import Dataset
from viewmere.plans.ingest.deliveries import (
    CsvDelivery,
    filter_files_by_format,
    report_unreadable,
    snapshot_and_validate,
)
from viewmere.plans.lake.run import LakeRun
from viewmere.schemas import SOURCES
from viewmere.sources.csv_bodies import explode_csv_cells, parse_csv_bodies
from viewmere.sources.inference import infer_csv_column_types, infer_json_column_types
from viewmere.sources.json_bodies import explode_json_cells, parse_json_bodies
from viewmere.workspace import (
    run_concurrently,
    materialize,
    generate_unique_path,
    generate_run_id,
    stage,
)


def _read_landing_files(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    return filter_files_by_format(
        Dataset(spark, data_dir).raw("landing_files"), file_format
    )


def csv_read_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every cell of the CSV landing files, regardless of header, and write a report of unreadable files."""
    parsed = materialize(parse_csv_bodies(_read_landing_files(spark, data_dir, "csv")))
    report_unreadable(
        parsed, generate_unique_path(spark, "unreadable-csv-files", out_dir)
    )
    return explode_csv_cells(parsed)


def json_read_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every value of the JSON landing files, in either layout, and write a report of unreadable files."""
    parsed = materialize(
        parse_json_bodies(_read_landing_files(spark, data_dir, "json"))
    )
    report_unreadable(
        parsed, generate_unique_path(spark, "unreadable-json-files", out_dir)
    )
    return explode_json_cells(parsed)


def files_read_inferred_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer each landing file's column types from all of its values, and write a report of unreadable files."""
    parsers = {"csv": parse_csv_bodies, "json": parse_json_bodies}
    parsed = run_concurrently(
        spark,
        parsers,
        lambda fmt: stage(parsers[fmt](_read_landing_files(spark, data_dir, fmt))),
    )
    all_files = parsed["csv"].unionByName(parsed["json"], allowMissingColumns=True)
    report_unreadable(
        all_files, generate_unique_path(spark, "unreadable-files", out_dir)
    )
    return infer_csv_column_types(parsed["csv"]).union(
        infer_json_column_types(parsed["json"])
    )


def identify_file_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the source of each readable CSV file from its header, so that unlabelled files can be routed."""
    headers = materialize(
        parse_csv_bodies(_read_landing_files(spark, data_dir, "csv")).drop("records")
    )
    identified = identify_sources(headers.filter("problem IS NULL"))
    return identified.select("file_id", "source_name", "detected_source", "match_kind")


def delivery_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift to raise with producers: missing, extra or duplicate columns and the first file affected."""
    columns = ("file_id", "source_name", "header", "problem")
    csv_files = parse_csv_bodies(_read_landing_files(spark, data_dir, "csv")).select(
        *columns
    )
    json_files = parse_json_bodies(_read_landing_files(spark, data_dir, "json")).select(
        *columns
    )
    return detect_header_drift(materialize(csv_files.union(json_files)))


def raw_validation_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Snapshot all landing records, and validate that each source's expected fields are present and populated."""
    files = Dataset(spark, data_dir).raw("landing_files")
    return snapshot_and_validate(
        files,
        out_dir or generate_unique_path(spark, "validated"),
        generate_run_id(as_of),
    )


def bronze_layer_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the CSV landing files into six bronze tables, profile the tables, and return each file's load outcome."""
    dataset = Dataset(spark, data_dir)
    run = LakeRun.start(spark, out_dir, as_of)
    delivery = CsvDelivery(dataset.raw("landing_files"))

    def load_source(name: str) -> None:
        bronze = run.produce(
            "bronze",
            name,
            lambda: delivery.bronze(SOURCES[name], dataset.lookups([name]), as_of),
        )
        run.report(bronze, name, "bronze")

    run_concurrently(spark, SOURCES, load_source)
    return delivery.outcomes()


def load_bronze_table(
    dataset: Dataset, name: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV landing files of one source, and return its bronze table with all columns."""
    delivery = CsvDelivery(
        dataset.raw("landing_files").filter(f"source_name = {literal(name)}")
    )
    run = LakeRun.start(dataset.spark, out_dir, dataset.as_of)
    return run.produce(
        "bronze",
        name,
        lambda: delivery.bronze(SOURCES[name], dataset.lookups([name]), dataset.as_of),
    )


def bronze_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the user files into bronze. Files without join dates fall back to each user's first watch date."""
    return load_bronze_table(Dataset(spark, data_dir, as_of), "users", out_dir).select(
        "bronze_id",
        "file_id",
        *SOURCES["users"].checked,
        "data_source",
        "ingestion_timestamp",
    )


def bronze_watch_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the watch history files into bronze, deriving missing durations and completion flags from the catalogue."""
    return load_bronze_table(
        Dataset(spark, data_dir, as_of), "watch_history", out_dir
    ).select(
        "bronze_id",
        "file_id",
        "session_id",
        *SOURCES["watch_history"].checked,
        "completed",
    )
