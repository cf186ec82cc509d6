"""Read executed plans and task metrics from the Spark event log, including persisted and checkpointed stages."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import zstandard
from pyspark.sql import SparkSession


class EventLog:
    """Log an active session's events to a directory, from construction until the first read or context exit."""

    def __init__(self, spark: SparkSession, log_dir: Path):
        jvm = spark._jvm
        self._context = spark._jsc.sc()
        self._folder = log_dir
        conf = self._context.getConf().set("spark.eventLog.rolling.enabled", "false")
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        attempt_id = jvm.scala.Option.empty()
        self._listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, conf, self._context.hadoopConfiguration()
        )
        self._listener.start()
        self._context.listenerBus().addToEventLogQueue(self._listener)

    def __enter__(self) -> "EventLog":
        return self

    def __exit__(self, *_: object) -> None:
        if self._listener:
            self._context.listenerBus().waitUntilEmpty(120_000)
            self._context.removeSparkListener(self._listener)
            self._listener.stop()
            self._listener = None

    def _lines(self) -> Iterator[str]:
        self.__exit__()
        with zstandard.open(
            self._folder / "events.zstd", "rt", encoding="utf-8"
        ) as lines:
            yield from lines

    def steps(self) -> Counter:
        """Count nodes by name across all logged physical plans."""
        return Counter(
            name
            for line in self._lines()
            for name in re.findall(r'"nodeName":"(\w+)', line)
        )

    def _total(self, group: str, metric: str) -> int:
        tasks = (
            json.loads(line)
            for line in self._lines()
            if '"SparkListenerTaskEnd"' in line
        )
        return sum(task["Task Metrics"][group][metric] for task in tasks)

    def rows_read(self) -> int:
        """Return the number of rows read from storage across all tasks."""
        return self._total("Input Metrics", "Records Read")

    def rows_written(self) -> int:
        """Return the number of rows written to storage across all tasks."""
        return self._total("Output Metrics", "Records Written")

    def rows_shuffled(self) -> int:
        """Return the number of shuffle records written across all tasks."""
        return self._total("Shuffle Write Metrics", "Shuffle Records Written")
