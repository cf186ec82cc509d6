"""Definitions of the four gold KPI tables: their inputs, build functions and summaries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewmere.operators import kpis, summaries
from viewmere.operators.reshape import create_literal_df
from viewmere.schemas import SOURCES


@dataclass(frozen=True)
class KpiTable:
    """Definition of a gold KPI table.

    Attributes:
        name: Table name in the lake.
        dimension: Silver dimension table that sets the grain: one output row per dimension row.
        logs: Silver event logs used as input.
        event_count: Column that counts the rows of the first log.
        score: Primary score column.
        section: Section name in the gold summary.
        build: Builds the table from the silver tables and the as-of timestamp.
        summarize: Builds the table's single-row summary.
        counted: SQL predicate that a log row must satisfy to be counted.
    """

    name: str
    dimension: str
    logs: tuple[str, ...]
    event_count: str
    score: str
    section: str
    build: Callable[[Mapping[str, DataFrame], datetime], DataFrame]
    summarize: Callable[[DataFrame], DataFrame]
    counted: str = "true"

    @property
    def reads(self) -> tuple[str, ...]:
        """Names of all silver input tables."""
        return (self.dimension, *self.logs)

    @property
    def needs(self) -> tuple[str, str]:
        """Names of the required silver input tables."""
        return (self.dimension, self.logs[0])

    @property
    def key(self) -> str:
        """Name of the primary key column."""
        return SOURCES[self.dimension].record_id


ENGAGEMENT = KpiTable(
    name="user_engagement_kpis",
    dimension="users",
    logs=("watch_history",),
    event_count="total_watches",
    score="engagement_score",
    section="user_engagement",
    build=lambda silver, as_of: kpis.user_engagement(
        silver["users"], silver["watch_history"]
    ),
    summarize=summaries.engagement_summary,
)
CONTENT = KpiTable(
    name="content_performance_kpis",
    dimension="movies",
    logs=("watch_history", "reviews"),
    event_count="total_watches",
    score="engagement_score",
    section="content_performance",
    build=lambda silver, as_of: kpis.content_performance(
        silver["movies"], silver["watch_history"], silver.get("reviews")
    ),
    summarize=summaries.content_summary,
)
RECOMMENDATIONS = KpiTable(
    name="recommendation_kpis",
    dimension="movies",
    logs=("recommendation_logs",),
    event_count="times_recommended",
    score="recommendation_relevance",
    section="recommendations",
    build=lambda silver, as_of: kpis.recommendation_kpis(
        silver["movies"], silver["recommendation_logs"]
    ),
    summarize=summaries.recommendation_summary,
)
RETENTION = KpiTable(
    name="retention_kpis",
    dimension="users",
    logs=("watch_history",),
    event_count="total_watches",
    score="retention_score",
    section="retention",
    build=lambda silver, as_of: kpis.retention_kpis(
        silver["users"], silver["watch_history"], as_of
    ),
    summarize=summaries.retention_summary,
    counted="watch_date IS NOT NULL",
)
GOLD_TABLES = {
    table.name: table for table in (ENGAGEMENT, CONTENT, RECOMMENDATIONS, RETENTION)
}


def gold_summary(
    spark: SparkSession, gold: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Return a single row with a ``timestamp`` and a summary struct for each of the given KPI tables."""
    sections = {
        GOLD_TABLES[name]
        .section: GOLD_TABLES[name]
        .summarize(df)
        .selectExpr("struct(*)")
        .scalar()
        for name, df in gold.items()
    }
    return create_literal_df(spark, [(as_of,)], "timestamp timestamp_ntz").withColumns(
        sections
    )
