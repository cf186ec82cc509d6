"""Load and validate a table of landing files: ``file_id``, ``source_name``, ``file_format``, ``body``."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from viewmere.functions.sql import literal
from viewmere.operators import conform, deliveries
from viewmere.schemas import SOURCES, Source
from viewmere.sources.csv_bodies import explode_csv_records, parse_csv_bodies
from viewmere.sources.files import write_json
from viewmere.sources.json_bodies import explode_json_records, parse_json_bodies
from viewmere.workspace import run_concurrently, materialize, stage


def filter_files_by_format(files: DataFrame, file_format: str) -> DataFrame:
    """Filter landing files to one format and select the columns needed for parsing."""
    return files.filter(f"file_format = {literal(file_format)}").select(
        "file_id", "source_name", "body"
    )


class CsvDelivery:
    """A batch of CSV files, parsed once and reused to build any number of bronze tables.

    Records get sequential ids per source starting at ``first_id``, ordered by file and position in the file.
    ``keep`` persists the parsed files for reuse.
    """

    def __init__(
        self,
        files: DataFrame,
        first_id: int = 0,
        keep: Callable[[DataFrame], DataFrame] = stage,
    ):
        parsed = parse_csv_bodies(filter_files_by_format(files, "csv"))
        with_counts = parsed.selectExpr(
            "*", "CAST(size(records) AS BIGINT) AS record_count"
        )
        self.files = keep(deliveries.route_files(with_counts))
        self._loaded = self.files.filter("status = 'loaded'")
        self._first_ids = keep(deliveries.compute_bronze_id_offsets(self.files))
        self._first_id = first_id

    def bronze(
        self, source: Source, lookups: conform.Lookups, as_of: datetime
    ) -> DataFrame:
        """Return the typed and enriched records of one source, with lineage columns."""
        records = explode_csv_records(self._loaded.join(self._first_ids, "file_id"))
        bronze_id_expr = f"{self._first_id} + first_id + record_no AS bronze_id"
        text_df = deliveries.build_text_table(
            records, source, bronze_id_expr, "file_id", conform.ABSENT_COLUMNS
        )
        enriched = conform.enrich(
            deliveries.parse_text_table(text_df, source), source, lookups, as_of
        )
        return conform.add_lineage(enriched, source.name, as_of)

    def outcomes(self) -> DataFrame:
        """Return the load outcome of each file."""
        return deliveries.summarize_load_outcomes(
            self.files, explode_csv_records(self._loaded)
        )


def report_unreadable(parsed: DataFrame, path: str) -> None:
    """Write a JSON report of the files that failed to parse and their errors."""
    write_json(
        parsed.filter("problem IS NOT NULL").select(
            "file_id", "source_name", "problem"
        ),
        path,
    )


def snapshot_and_validate(files: DataFrame, root: str, run_id: str) -> DataFrame:
    """Snapshot all records of the readable files as strings, one table per source, and write the validation result.

    Output goes under ``root/run_id``, so earlier snapshots are preserved. Returns the validation result.
    """
    spark = files.sparkSession
    known_source_files = files.filter(files["source_name"].isin(list(SOURCES)))
    parsers = {"csv": parse_csv_bodies, "json": parse_json_bodies}
    parsed = run_concurrently(
        spark,
        parsers,
        lambda fmt: materialize(
            deliveries.with_layer_header(
                parsers[fmt](filter_files_by_format(known_source_files, fmt))
            )
        ),
    )
    csv_files, json_files = (parsed[fmt].filter("problem IS NULL") for fmt in parsers)
    columns = ("source_name", "layer_header", "file_id", "record_no", "cells")
    records = stage(
        explode_csv_records(csv_files)
        .select(*columns)
        .union(explode_json_records(json_files).select(*columns))
    )

    def write_snapshot(name: str) -> None:
        table = deliveries.build_text_table(
            records, SOURCES[name], "file_id", "record_no"
        )
        table.write.parquet(f"{root}/{run_id}/snapshot/{name}")

    run_concurrently(spark, SOURCES, write_snapshot)
    headers = csv_files.select(*columns[:2]).union(json_files.select(*columns[:2]))
    result = materialize(deliveries.validate_fields(headers, records))
    write_json(result, f"{root}/{run_id}/validation")
    return result
