"""Data quality report storage, partitioned by run, stage and source so that reports never overwrite each other."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewmere.config import THRESHOLDS, QualityThresholds
from viewmere.filesystem import Folder
from viewmere.operators.reports import (
    REPORT_SCHEMA,
    extract_category_counts,
    build_quality_report,
    build_value_profile,
)
from viewmere.operators.reshape import create_literal_df
from viewmere.schemas import Source
from viewmere.sources.files import write_json, write_table
from viewmere.workspace import materialize


def _partition_path(source_name: str, run_id: str, stage: str) -> str:
    return f"run_id={run_id}/stage={stage}/source={source_name}"


class ReportStore:
    """Stores quality reports as nested JSON under ``reports/``.

    Full value counts can be arbitrarily large, so they are stored as tables under ``distributions/``; the report
    itself contains only the distinct count and the most frequent values.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def has(self, source_name: str, run_id: str, stage: str) -> bool:
        """Return whether the given run finished writing this report."""
        return self.folder.has(
            f"reports/{_partition_path(source_name, run_id, stage)}/_SUCCESS"
        )

    def save(
        self,
        df: DataFrame,
        source: Source,
        as_of: datetime,
        run_id: str,
        stage: str = "raw",
        thresholds: QualityThresholds = THRESHOLDS,
    ) -> None:
        """Profile a table and save its report, overwriting any partial output from the same run."""
        partition = _partition_path(source.name, run_id, stage)
        profile = build_value_profile(df, source)
        if source.find(source.categories, df.columns):
            profile = materialize(profile)
            write_table(
                extract_category_counts(profile),
                self.folder / f"distributions/{partition}",
                "overwrite",
            )
        report = build_quality_report(df, source, as_of, thresholds, profile)
        write_json(report, self.folder / f"reports/{partition}", "overwrite")

    def save_violations(self, violations: DataFrame, run_id: str) -> None:
        """Save the rule violation counts for a run's sources."""
        write_table(
            violations, self.folder / f"violations/run_id={run_id}", "overwrite"
        )

    def violations(self, run_id: str) -> DataFrame:
        """Read a run's rule violation counts by ``table_name`` and ``column_name``."""
        if not self.folder.has(f"violations/run_id={run_id}"):
            return create_literal_df(
                self.spark,
                [],
                "table_name string, column_name string, violations bigint",
            )
        return self.spark.read.parquet(self.folder / f"violations/run_id={run_id}")

    def read(self, stage: str = "raw") -> DataFrame:
        """Read a stage's reports across all runs, with their ``run_id``. The result is empty if none were saved."""
        schema = f"{REPORT_SCHEMA}, run_id string, stage string"
        if not self.folder.has("reports"):
            return create_literal_df(self.spark, [], schema)
        reports = self.spark.read.schema(schema).json(
            self.folder / "reports", mode="FAILFAST"
        )
        return reports.filter(reports["stage"] == stage).drop("source")
