"""Spark session setup, with the configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Without this, Spark processes a skewed join key in a single task whenever a later step groups by the same key.
_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _FORCE_SKEW_JOIN_KEY: "true",
    # Record skewed shuffle block sizes accurately so skew detection works with thousands of partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A lake run compiles several hundred small stages, most of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a Spark session or return the active one. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("viewmere").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization on an externally created session, unless the option is already set."""
    if spark.conf.get(_FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_KEY, "true")


@contextmanager
def unsorted_joins(spark: SparkSession) -> Iterator[None]:
    """Prefer shuffled hash joins over sort-merge joins within this context.

    Spark uses a hash join only if every build-side partition is at most the advisory partition size, and falls
    back to sort-merge otherwise. A threshold already set on the session is left unchanged.
    """
    if spark.conf.get(_HASH_JOIN_THRESHOLD_KEY, None) is not None:
        yield
        return
    spark.conf.set(
        _HASH_JOIN_THRESHOLD_KEY,
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"),
    )
    try:
        yield
    finally:
        spark.conf.unset(_HASH_JOIN_THRESHOLD_KEY)
