"""Intermediate results stored in the shared checkpoint directory, where they survive executor loss."""

import tempfile
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from viewmere.filesystem import Folder

Name = TypeVar("Name")
Result = TypeVar("Result")

# Maximum size of a table to broadcast, measured both on disk and serialized as JSON.
BROADCAST_THRESHOLD_BYTES = 64 << 20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="viewmere-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_unique_path(
    spark: SparkSession, label: str, parent_dir: str | None = None
) -> str:
    """Return a unique path under ``parent_dir``, which defaults to the checkpoint directory."""
    return f"{parent_dir or get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def generate_run_id(as_of: datetime) -> str:
    """Return a unique run ID that sorts by ``as_of``, then by run start time."""
    return f"{as_of:%Y%m%dT%H%M%S}-{time.time_ns():016x}{uuid.uuid4().hex[:6]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputing it when a plan uses it more than once."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class ScratchDirectory:
    """A unique temporary directory under the checkpoint directory, deleted on release or application exit."""

    def __init__(self, spark: SparkSession, label: str = "staged"):
        self.folder = Folder(spark, generate_unique_path(spark, label))
        self.release = self.folder.create_temporary()

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this directory as Parquet and read it back."""
        path = self.folder / uuid.uuid4().hex
        df.write.parquet(path, mode="error")
        return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table, as an alternative to :func:`materialize`.

    Later scans benefit from column pruning, and Spark has accurate size statistics: it broadcasts a
    staged table only if it is below the broadcast threshold, and shuffles it otherwise. The table is written
    to a new temporary directory that is deleted on application exit.
    """
    return ScratchDirectory(df.sparkSession).stage(df)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Stage the smaller side of a join and broadcast it if it fits, to avoid shuffling the larger side.

    Both its on-disk size and its JSON-serialized size must be at most ``max_bytes``. If the table is larger,
    or broadcast joins are disabled for the session, it is returned without a broadcast hint.
    """
    scratch_dir = ScratchDirectory(df.sparkSession)
    staged_df = scratch_dir.stage(df)
    broadcast_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_disabled or scratch_dir.folder.size() > max_bytes:
        return staged_df
    json_size_bytes = staged_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return broadcast(staged_df) if json_size_bytes <= max_bytes else staged_df


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` to use all cores before a step that is compute-heavy relative to its input size."""
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)


def run_concurrently(
    spark: SparkSession, names: Iterable[Name], func: Callable[[Name], Result]
) -> dict[Name, Result]:
    """Submit independent Spark jobs concurrently, so that small tables are not blocked by large ones.

    Waits for all jobs to finish, then raises the first exception, if any, in the order of ``names``.
    """
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(len(names), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
