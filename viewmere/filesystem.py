"""Helpers for marker files and small status files on any Hadoop-compatible file system."""

from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create_temporary(self) -> Callable[[], object]:
        """Create this directory, which must not exist, mark it for deletion on exit and return a cleanup callback."""
        path = self._hadoop_path(self.path)
        if self._files.exists(path):
            raise FileExistsError(self.path)
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        return lambda: self._files.delete(path, True)

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._files.exists(self._hadoop_path(self / name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``*/_SUCCESS``."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._hadoop_path(self / pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def size(self, name: str = "") -> int:
        """Return the total size of a file or directory in bytes."""
        return self._files.getContentSummary(self._hadoop_path(self / name)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file within this directory."""
        if not self._files.rename(
            self._hadoop_path(self / name), self._hadoop_path(self / new_name)
        ):
            raise OSError(f"Cannot rename {self / name} to {new_name}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._files.create(self._hadoop_path(self / name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
