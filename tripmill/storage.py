"""Path utilities for any Hadoop-compatible file system, and shared temporary folders."""

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Coordinates and times are numeric strings, which Snappy (Spark's default) compresses poorly.
PARQUET_OPTIONS = {"compression": "zstd"}


class Location:
    """A path or URI, resolved the way Spark's readers and writers resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._files.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    @property
    def depth(self) -> int:
        """The number of slashes in the path Spark reports for a file directly in this folder."""
        return self._path.toString().rstrip("/").count("/") + 1

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def make_empty_file(self) -> None:
        """Create an empty file, raising `FileExistsError` if it already exists."""
        if not self._files.createNewFile(self._path):
            raise FileExistsError(self.uri)

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries under this folder that match a glob pattern."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return sorted(match.getPath().getName() for match in matches or ())

    def last_child(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob under this folder, or None."""
        return max(self.names(pattern), default=None)


class RunFolder(Location):
    """A new, uniquely named folder. These are the only paths that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)
        self.make_folder()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)


def create_shared_folder(spark: SparkSession, label: str) -> RunFolder:
    """Create a folder that all executors can access. It is deleted when the application exits."""
    folder = RunFolder(spark, _shared_root(spark), f"tripmill-{label}")
    folder.remove_at_exit()
    return folder


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a folder with `create_shared_folder` and return its path."""
    return create_shared_folder(spark, label).path


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
